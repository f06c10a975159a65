"""Test generic operators against brute-force results, with settings that split every key."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoptrail.journeys.baskets import viewed_together
from shoptrail.operators import scans
from shoptrail.operators.bloom import probably_among
from shoptrail.operators.calendars import time_range_filter
from shoptrail.operators.graphs import connected_components, propagate
from shoptrail.operators.joins import LookupTable, salted_join
from shoptrail.operators.pairs import meetings
from shoptrail.operators.ranking import with_cumulative_sums
from shoptrail.operators.regression import fit_least_squares, predict_linear
from shoptrail.operators.skew import SaltingPlan, apply_per_key
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    at,
    make_df,
    explain_plan,
    session_with,
    collect_sorted,
)

NO_COALESCE_CONF = {
    **CLUSTER_LIKE_CONF,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster_like, how):
    keys = ["hot"] * 60 + ["unlisted"] * 20 + [None] * 20 + ["a", "b", ""]
    df = make_df(
        cluster_like, [(key, n % 3) for n, key in enumerate(keys)], "k string, n int"
    )
    lookup_rows = [
        ("hot", 1),
        ("hot", 2),
        ("a", 3),
        ("", None),
        (None, 5),
        ("unused", 6),
    ]
    lookup_df = make_df(cluster_like, lookup_rows, "k string, v int")
    assert collect_sorted(salted_join(df, lookup_df, ["k"], how)) == collect_sorted(
        df.join(lookup_df, ["k"], how)
    )


@pytest.mark.parametrize("key", ["hot", None])
def test_salted_join_distributes_duplicate_rows_across_partitions(spark, key):
    session = session_with(spark, NO_COALESCE_CONF)
    duplicates = session.range(4000, numPartitions=40).select(
        F.lit(key).cast("string").alias("k")
    )
    lookup_df = make_df(session, [("hot", 1)], "k string, v int")
    joined = salted_join(duplicates.checkpoint(), lookup_df, ["k"])
    partition_sizes = Counter(
        partition
        for partition, _ in joined.select(F.spark_partition_id(), "v").collect()
    )
    assert partition_sizes.total() == 4000
    assert max(partition_sizes.values()) < 4000 / 3


def test_lookup_is_broadcast_only_below_the_threshold(spark):
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"})
    schema = "k string, v struct<words: array<string>>"
    assert LookupTable(
        make_df(session, [("a", {"words": ["x"]})], schema), ["k"]
    ).is_small
    assert not LookupTable(
        make_df(session, [("a", {"words": ["x" * 3000]})], schema), ["k"]
    ).is_small


@pytest.mark.parametrize(
    ("memory", "join"), [("9999", "ShuffledHashJoin"), ("1", "SortMergeJoin")]
)
def test_lookup_uses_shuffled_hash_join_only_if_it_fits_in_memory(spark, memory, join):
    session = session_with(
        spark, {**CLUSTER_LIKE_CONF, "spark.shoptrail.lookupBytesPerTask": memory}
    )
    df = make_df(session, [("a",)] * 50 + [("b",)], "k string")
    joined = LookupTable(make_df(session, [("a", 1)], "k string, v int"), ["k"]).attach(
        df
    )
    assert join in explain_plan(joined)
    assert collect_sorted(joined) == [("a", 1)] * 50 + [("b", None)]


def test_apply_per_key_passes_complete_groups_and_splits_only_hot_keys(cluster_like):
    def count_by_key(df, split):
        return df.groupBy("k").count().withColumn("split", F.lit(split))

    keys = ["hot"] * 60 + [None] * 40 + ["a", "a", ""]
    counts = apply_per_key(
        make_df(cluster_like, [(key,) for key in keys], "k string"), ["k"], count_by_key
    )
    assert collect_sorted(counts) == [
        (None, 40, True),
        ("", 1, False),
        ("a", 2, False),
        ("hot", 60, True),
    ]


def test_time_range_filter_margins_are_inclusive(spark):
    def make_ranges(*bounds: tuple[float, float]):
        return make_df(
            spark, [(at(a), at(b)) for a, b in bounds], "a timestamp, b timestamp"
        )

    overlapping = [(-99, -10), (15, 99), (-9e8, 9e8), (1e7, 1e7)]
    df = make_ranges(*overlapping, (-99, -10.000001), (15.000001, 99), (5e6, 5e6))
    predicate = time_range_filter(make_ranges((0, 5), (1e7, 1e7)), "a", "b", margin=10)
    assert collect_sorted(df.filter(predicate)) == collect_sorted(
        make_ranges(*overlapping)
    )
    assert df.filter(time_range_filter(make_ranges(), "a", "b")).isEmpty()


@pytest.fixture(params=[True, False], ids=["split", "whole"])
def split(request) -> bool:
    return request.param


@pytest.fixture
def timeline(cluster_like):
    rng = Random(1)
    rows = {
        (rng.choice("aaab"), at(rng.randrange(900)), rng.randrange(3))
        for _ in range(400)
    }
    rows |= {("alone", at(0), 0), ("apart", at(-9e8), 0), ("apart", at(-2e9), 0)}
    rows_with_values = [
        (*row, rng.choice([None, None, rng.randint(-9, 9)])) for row in sorted(rows)
    ]
    return make_df(
        cluster_like, rows_with_values, "k string, t timestamp, n int, v bigint"
    )


def test_with_total_matches_aggregate_join(timeline, split):
    max_value = F.max(F.when(F.col("k") != "alone", F.col("v")))
    expected = timeline.join(timeline.groupBy("k").agg(max_value), "k")
    assert collect_sorted(
        scans.with_total(timeline, ["k"], "high", max_value, split)
    ) == collect_sorted(expected)


def test_with_lag_lead_matches_window_functions(timeline, split):
    window = Window.partitionBy("k").orderBy("t", "n")
    expected = timeline.select("*", F.lag("v").over(window), F.lead("t").over(window))
    lag_columns = {"before": "v"}
    lead_columns = {"after": "t"}
    actual = scans.with_lag_lead(
        timeline, ["k"], ["t", "n"], lag_columns, lead_columns, split
    )
    assert collect_sorted(actual) == collect_sorted(expected)


def test_running_aggregates_match_window_functions(timeline, split):
    forward, backward = (
        Window.partitionBy("k").orderBy(order("t")) for order in (F.asc, F.desc)
    )
    expected = timeline.select(
        "*",
        F.zeroifnull(F.sum("v").over(forward)),
        F.max("v").over(forward),
        F.min("v").over(backward),
    )
    aggregates = {
        "total": scans.running_sum("v"),
        "high": scans.running_max("v"),
        "low": scans.running_min("v", backward=True),
    }
    actual = scans.with_running_aggregates(
        timeline, ["k"], ["t"], aggregates, split=split
    )
    assert collect_sorted(actual) == collect_sorted(expected)


def test_runs_collapse_across_block_boundaries(timeline, split):
    df = timeline.withColumn("v", F.isnull("v")).withColumn("weight", F.col("n") + 1)
    runs = [
        list(run)
        for _, run in groupby(collect_sorted(df), lambda row: (row[0], row[3]))
    ]
    expected = [(*run[0][:4], sum(row[4] for row in run)) for run in runs]
    assert (
        collect_sorted(scans.collapse_runs(df, ["k"], ["t", "n"], "v", "weight", split))
        == expected
    )


def test_next_event_range_is_inclusive(cluster_like):
    probe_rows = [("a", at(second)) for second in (-1, 0, 0, 300, 300.5, 1000)] + [
        ("b", at(300))
    ]
    event_rows = [("a", at(300)), ("a", at(300)), ("a", at(400))]
    actual = scans.with_next_event(
        make_df(cluster_like, probe_rows, "k string, t timestamp"),
        "t",
        make_df(cluster_like, event_rows, "k string, event_time timestamp"),
        ["k"],
        within=300,
        name="next",
    )
    assert [row[-1] for row in collect_sorted(actual)] == [
        None,
        *[at(300)] * 3,
        at(400),
        None,
        None,
    ]


def test_cumulative_sums_span_range_partitions(spark):
    rows = sorted((7 if row_id % 3 else row_id, row_id) for row_id in range(500))
    ranked, totals = with_cumulative_sums(
        make_df(
            session_with(spark, NO_COALESCE_CONF), rows[::-1], "v bigint, id bigint"
        ),
        ["v", "id"],
        {"position": F.lit(1), "so_far": F.col("v")},
    )
    running_sums = list(accumulate(value for value, _ in rows))
    assert collect_sorted(ranked) == [
        (*row, n + 1, running_sums[n]) for n, row in enumerate(rows)
    ]
    assert totals == {"position": 500, "so_far": running_sums[-1]}


def test_least_squares_matches_numpy_including_rank_deficient_designs(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 30, (20, 3)).astype(float)
    designs = {
        "regular": base,
        "constant": np.column_stack([np.full(20, 0.1), base[:, :2]]),
        "collinear": np.column_stack([base[:, 0], 3 * base[:, 0] + 1, base[:, 1]]),
        "one point": base[:1],
        "two points": base[:2],
    }
    rows, expected = [], []
    for name, design in designs.items():
        labels = rng.normal(1000, 300, len(design))
        with_intercept = np.column_stack([design, np.ones(len(design))])
        fitted = with_intercept @ np.linalg.lstsq(with_intercept, labels)[0]
        rows += [(name, n, *design[n], labels[n]) for n in range(len(design))]
        expected += [(name, n, float(value)) for n, value in enumerate(fitted)]
    train_df = make_df(
        spark, rows, "k string, n int, a double, b double, c double, y double"
    )
    features = {f"{name}_weight": F.col(name) for name in "abc"}
    scored = train_df.join(fit_least_squares(train_df, ["k"], features, "y"), "k")
    assert_same_rows(
        collect_sorted(scored.select("k", "n", predict_linear(features))), expected
    )


def test_cooccurrences_include_all_groups_of_each_recurring_pair(cluster_like):
    rng = Random(5)
    groups = [
        rng.sample(range(40), size) for size in [1, 2, 3, 4] * 15 + [5, 12, 25, 40]
    ]
    groups_by_pair = defaultdict(list)
    for group_id, items in enumerate(groups):
        for pair in combinations(sorted(items), 2):
            groups_by_pair[pair].append(group_id)
    members = [
        (group_id, item) for group_id, items in enumerate(groups) for item in items
    ]
    actual = defaultdict(list)
    for group_id, *pair in collect_sorted(
        meetings(make_df(cluster_like, members, "group int, item int"))
    ):
        actual[tuple(pair)].append(group_id)
    assert all(group_ids == groups_by_pair[pair] for pair, group_ids in actual.items())
    assert {
        pair for pair, group_ids in groups_by_pair.items() if len(group_ids) > 1
    } <= set(actual)


def test_large_groups_are_not_expanded_into_all_pairs(cluster_like):
    def count_cooccurrences(num_large_groups: int, **options) -> int:
        members = [
            (group, item) for group in range(num_large_groups) for item in range(300)
        ]
        members += [(9, 1), (9, 2)]
        return meetings(
            make_df(cluster_like, members, "group int, item int"), **options
        ).count()

    assert count_cooccurrences(1) == 2
    assert count_cooccurrences(2, best_partners=2) <= 2 * 300 * 3


def test_pruning_partially_overlapping_large_groups_preserves_top_k(spark):
    """Shoppers view fixed sets of four products; a crawler views random catalogue samples."""
    rng = Random(3)
    groups = [range(start, start + 4) for start in range(0, 400, 4) for _ in range(6)]
    crawls = [rng.sample(range(410), 120) for _ in range(8)]
    members = [
        (group_id, item)
        for group_id, items in enumerate(groups + crawls)
        for item in items
    ]
    session = session_with(
        spark, {**CLUSTER_LIKE_CONF, "spark.shoptrail.largeGroupItems": "20"}
    )
    df = make_df(session, members, "group int, item int")

    groups_by_item = defaultdict(set)
    for group_id, item in members:
        groups_by_item[item].add(group_id)
    expected = []
    for item, item_groups in groups_by_item.items():
        candidates = [
            (other, g)
            for other, g in groups_by_item.items()
            if len(item_groups & g) > 1
        ]
        ranked = sorted(
            (-len(item_groups & g) / len(item_groups | g), n)
            for n, g in candidates
            if n != item
        )
        expected += [
            (item, rank, other) for rank, (_, other) in enumerate(ranked[:3], 1)
        ]
    views = df.toDF("user_session", "product_id").withColumn(
        "event_type", F.lit("view")
    )
    actual = collect_sorted(
        viewed_together(views, limit=3), "product_id", "position", "other_product_id"
    )
    assert actual == sorted(expected)

    num_crawl_pairs = (
        meetings(df, best_partners=3).filter(F.col("group") >= len(groups)).count()
    )
    assert num_crawl_pairs < len(crawls) * 120 * 119 / 2 / 10


def test_pairs_are_pruned_when_all_groups_are_large(spark):
    rng = Random(4)
    members = [
        (group, item) for group in range(20) for item in rng.sample(range(4000), 2000)
    ]
    num_pairs = meetings(
        make_df(spark, members, "group int, item int"), best_partners=5
    ).count()
    assert num_pairs < 20 * 2000 * 1999 / 2 / 10


@pytest.mark.parametrize("filter_bytes", ["1000000", "4096"])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, filter_bytes
):
    session = session_with(
        spark, {**CLUSTER_LIKE_CONF, "spark.shoptrail.filterBytes": filter_bytes}
    )
    filtered = probably_among(
        session.range(200_000), session.range(5000), F.xxhash64("id")
    )
    ids = [row_id for (row_id,) in collect_sorted(filtered)]
    assert ids[:5000] == list(range(5000))
    assert len(ids) < 5000 + 200_000 / 100


def test_bloom_filter_is_skipped_when_size_limit_is_too_small(spark):
    session = session_with(spark, {"spark.shoptrail.filterBytes": "512"})
    df = session.range(10)
    assert probably_among(df, session.range(10_000), F.xxhash64("id")) is df


def test_hot_key_threshold_scales_with_rows_per_partition(spark):
    session = session_with(spark, {"spark.sql.shuffle.partitions": "20000"})
    # The hot key has twice the rows of an average partition, but only 1 in 10,000 rows overall.
    key_counts = session.range(10**6, numPartitions=1).selectExpr(
        "id", "if(id = 7, 2e5, 2e3) AS rows"
    )
    hot_keys = collect_sorted(
        key_counts.filter(SaltingPlan(key_counts, ["id"], weight="rows").is_hot), "id"
    )
    assert (7,) in hot_keys and len(hot_keys) < 1000


def test_long_chain_is_one_connected_component(spark):
    chain = spark.range(50_000).selectExpr("id AS a", "id + 1 AS b")
    assert collect_sorted(
        connected_components(chain).groupBy("component").count(), "count"
    ) == [(50_001,)]


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = Random(2).sample(range(400), 400)
    edges = list(zip(chain, chain[1:])) + [(500, leaf) for leaf in range(501, 600)]
    edges += [(700, 701), (701, 702), (702, 700), (701, 700), (800, 800)]
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted(
        connected_components(make_df(spark, edges, "a int, b int"))
    ):
        nodes_by_component[component].append(node)
    expected = [range(400), range(500, 600), range(700, 703), [800]]
    assert sorted(nodes_by_component.values()) == [list(nodes) for nodes in expected]
    assert all(label in nodes for label, nodes in nodes_by_component.items())


@pytest.mark.parametrize("total", [None, 1.0])
def test_propagation_matches_matrix_iteration(cluster_like, total):
    rng = np.random.default_rng(4)
    weights = rng.random((25, 25)) * (rng.random((25, 25)) < 0.2) / 10
    weights[:, 0], weights[:, 1], weights[2] = 0.03, 0, 0
    base = rng.random(25) / 100
    edges = [
        (int(src), int(dst), weights[dst, src]) for dst, src in zip(*weights.nonzero())
    ]
    values = np.zeros(25)
    for _ in range(8):
        values = base + weights @ values
        values += (total - values.sum()) / 25 if total else 0
    actual = propagate(
        make_df(cluster_like, list(enumerate(base)), "node int, base double"),
        make_df(cluster_like, edges, "sender int, receiver int, weight double"),
        iterations=7,
        total=total,
    )
    assert_same_rows(collect_sorted(actual), list(enumerate(values.tolist())))
