"""Test that product co-occurrence shuffles integer surrogate keys without changing results."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from shoptrail.journeys import baskets
from shoptrail.operators.pairs import meetings
from tests.support import (
    CLUSTER_LIKE_CONF,
    event,
    make_df,
    session_with,
    collect_sorted,
)


def views(spark, interactions: list[tuple], event_type: str = "view"):
    return make_df(
        spark,
        [event(0, event_type, user_session=s, product_id=p) for s, p in interactions],
    )


def expected_top_similar(interactions: list[tuple], limit: int) -> list[tuple]:
    sessions_by_product = defaultdict(set)
    for session, product in interactions:
        sessions_by_product[product].add(session)
    sessions_by_product.pop(None, None)
    rows = []
    for product, sessions in sessions_by_product.items():
        ranked = sorted(
            (
                -len(sessions & other_sessions) / len(sessions | other_sessions),
                other,
                len(sessions & other_sessions),
            )
            for other, other_sessions in sessions_by_product.items()
            if other != product and len(sessions & other_sessions) > 1
        )
        for rank, (neg_jaccard, other, shared_count) in enumerate(ranked[:limit], 1):
            rows.append((product, rank, other, shared_count, -neg_jaccard))
    return sorted(rows)


def test_pair_generation_uses_only_integer_keys(cluster_like, monkeypatch):
    def spy_meetings(members, **options):
        if members.sparkSession is cluster_like:
            input_dtypes.append(members.dtypes)
        return meetings(members, **options)

    input_dtypes = []
    interactions = [(session, product) for session in "st" for product in "pq"]
    monkeypatch.setattr(baskets, "meetings", spy_meetings)
    assert collect_sorted(
        baskets.viewed_together(views(cluster_like, interactions))
    ) == expected_top_similar(interactions, 5)
    assert input_dtypes == [[("group", "bigint"), ("item", "bigint")]]


@pytest.mark.parametrize(
    "settings", [{}, {**CLUSTER_LIKE_CONF, "spark.shoptrail.hotKeyRows": "20"}]
)
def test_viewed_together_matches_brute_force_on_edge_cases(spark, settings):
    # Synthetic IDs whose string sort order differs from both numeric and UTF-16 order.
    products = [
        "",
        "0123",
        "123",
        "123-r",
        "20",
        "9",
        "Z",
        "a",
        "Ａ",
        "\U0001f6d2",
        None,
    ]
    rng = Random(6)
    sessions = [None, "", " ", "s" * 2000, *map(str, range(20))]
    interactions = [
        (session, product)
        for session in sessions
        for product in rng.sample(products, 3)
    ]
    tied_products = [*products, *map(str, range(95, 105))]
    interactions += [
        (session, product)
        for session in ("crawl 1", "crawl 2")
        for product in tied_products
    ]
    interactions += (
        interactions[::3]
        + [(None, "9")] * 30
        + [("0", "seen once"), ("no product", None)]
    )
    result_df = baskets.viewed_together(
        views(session_with(spark, settings), interactions), limit=2
    )
    assert collect_sorted(result_df) == expected_top_similar(interactions, 2)


def test_counts_baskets_with_null_session_or_product(spark):
    purchases = [(session, product) for session in ("s", None) for product in "ppq"]
    itemsets_df = baskets.bought_together(
        views(spark, [*purchases, ("t", None), ("u", "r")], "purchase")
    )
    assert collect_sorted(itemsets_df) == [("p", "q", None, 2, 0.5, 2.0)]


def test_hot_session_gets_one_surrogate_key_without_partition_skew(spark):
    no_coalesce_conf = {
        **CLUSTER_LIKE_CONF,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    crawler_df = views(
        session_with(spark, no_coalesce_conf), [("crawl", str(n)) for n in range(2000)]
    )
    keyed_df = baskets._session_products(crawler_df, "view")
    group_ids, _, row_counts = zip(
        *collect_sorted(keyed_df.groupBy("group", F.spark_partition_id()).count())
    )
    assert len(set(group_ids)) == 1
    assert sum(row_counts) == 2000 and max(row_counts) < 500
