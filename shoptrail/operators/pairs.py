"""Find item pairs that co-occur in at least two groups, without exploding large groups."""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.operators.checkpoints import materialize, scratch_table
from shoptrail.operators.joins import LookupTable, lookup_join, salted_join
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.skew import SaltingPlan

# Factor by which the candidate sample grows in each trial that raises the similarity thresholds.
TRIAL_GROWTH_FACTOR = 8

# 64-bit parity sketches of the set of large groups that contain an item.
PARITY_COLUMNS = ["parity_1", "parity_2", "parity_3"]


def meetings(members: DataFrame, best_partners: int | None = None) -> DataFrame:
    """Return all ``(group, low, high)`` co-occurrences of item pairs that share two or more groups.

    ``members`` holds distinct ``(group, item)`` rows. Some pairs that co-occur only once are also
    returned, so callers must count the rows per pair and filter.

    Small groups are exploded into pairs directly, a bounded number per row. Large groups, such as
    a crawler's session, are only probed for the pairs found that way. The remaining pairs co-occur
    only in large groups, so both of their items must belong to at least two large groups. The
    result is therefore exact, and a single large group has linear cost.

    Set ``best_partners`` if only the top k neighbours per item are needed, ranked by the Jaccard
    similarity of their groups with ties going to the smaller item. Pairs that co-occur only in
    large groups are then pruned when they provably cannot be in either item's top k.
    """
    max_group_size = settings.LARGE_GROUP_ITEMS.value(members.sparkSession)
    members = materialize(members)
    group_sizes = members.groupBy("group").count()
    large_groups = LookupTable(
        group_sizes.filter(F.col("count") > max_group_size).drop("count"), ["group"]
    )
    if not large_groups.row_count:
        return _explode_pairs(members)

    small_group_df = large_groups.attach(members, "left_anti")
    large_group_df = materialize(large_groups.attach(members, "left_semi"))
    profiles = LookupTable(_build_item_profiles(large_group_df), ["item"])
    matched_pairs = materialize(
        _match_large_groups(profiles.attach(small_group_df, "inner"), large_group_df)
    )
    known_pairs = _explode_pairs(small_group_df).unionByName(matched_pairs)
    no_pruning_defaults = {
        "size": F.col("groups"),
        "bar": F.lit(0.0),
        "offered": F.lit(True),
    }
    query_items = profiles.table.filter(F.col("groups") > 1).withColumns(
        no_pruning_defaults
    )
    if best_partners is not None:
        query_items = _prune_by_similarity_threshold(
            query_items, members, known_pairs, large_group_df, best_partners
        )
    large_only_pairs = _find_candidate_overlaps(large_group_df, query_items).join(
        matched_pairs, ["low", "high"], "left_anti"
    )
    return known_pairs.unionByName(large_only_pairs)


def _explode_pairs(members: DataFrame) -> DataFrame:
    """Generate all item pairs within each group. Callers must ensure group sizes are bounded."""
    later_items = F.slice("items", F.col("index") + 2, F.size("items"))
    # A fixed partition count stops AQE from coalescing tasks with small input but large output.
    return (
        members.repartition(settings.shuffle_partitions(members.sparkSession), "group")
        .groupBy("group")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .select("group", "items", F.posexplode("items").alias("index", "low"))
        .select("group", "low", F.explode(later_items).alias("high"))
    )


def _build_item_profiles(large_group_df: DataFrame) -> DataFrame:
    """Count each item's large ``groups`` and summarize them as a fingerprint and parity sketches.

    The 128-bit ``fingerprint`` identifies the set of groups. Every group flips one bit in each of
    the ``PARITY_COLUMNS``, so the Hamming distance between two sketches is a lower bound on the
    size of the symmetric difference of their sets.
    """
    bit_masks = {
        name: F.expr(f"shiftleft(1L, hash('{name}', group) & 63)")
        for name in PARITY_COLUMNS
    }
    return large_group_df.groupBy("item").agg(
        F.count("*").alias("groups"),
        F.array(
            *[F.bit_xor(F.xxhash64(F.lit(seed), "group")) for seed in (1, 2)]
        ).alias("fingerprint"),
        *[F.bit_xor(mask).alias(name) for name, mask in bit_masks.items()],
    )


def _match_large_groups(
    small_group_df: DataFrame, large_group_df: DataFrame
) -> DataFrame:
    """Find the large groups that also contain the pairs generated from small groups.

    Each pair is looked up by the item that belongs to fewer large groups.
    """
    by_frequency = small_group_df.select(
        "group", F.struct("groups", "item").alias("item")
    )
    pairs = _explode_pairs(by_frequency).select(
        "low.item", F.col("high.item").alias("other")
    )
    rarer_item_matches = salted_join(
        materialize(pairs.distinct()), large_group_df, ["item"], "inner"
    )
    other_members = large_group_df.withColumnRenamed("item", "other")
    return _normalize_pair_order(
        salted_join(
            materialize(rarer_item_matches),
            other_members,
            ["group", "other"],
            "left_semi",
        )
    )


def _prune_by_similarity_threshold(
    query_items: DataFrame,
    members: DataFrame,
    known_pairs: DataFrame,
    large_group_df: DataFrame,
    top_k: int,
) -> DataFrame:
    """Set each item's total group count (``size``) and threshold (``bar``), and prune candidates.

    The threshold is the item's k-th highest similarity so far. It is initialized from
    ``known_pairs`` and raised in trials over increasingly large candidate samples. Among items with
    identical large groups, the smallest few dominate the rest, so only they remain ``offered``.
    """
    item_sizes = LookupTable(
        members.groupBy("item").agg(F.count("*").alias("size")), ["item"]
    )
    query_items = query_items.drop("size").join(item_sizes.table, "item")
    # Keep one extra candidate because an item cannot be its own neighbour.
    top_candidates = top_n_per_group(
        query_items, ["fingerprint"], ["size", "item"], top_k + 1
    )
    query_items = query_items.join(
        top_candidates.select("item", "position"), "item", "left"
    )
    query_items = query_items.withColumn("offered", F.isnotnull("position")).drop(
        "position"
    )
    query_items = _raise_score_thresholds(query_items, known_pairs, item_sizes, top_k)

    num_candidates = query_items.filter("offered").count()
    for exponent in range(
        int(log(1 + num_candidates / (2 * top_k), TRIAL_GROWTH_FACTOR)), 0, -1
    ):
        is_sampled = F.pmod(F.hash("item"), F.lit(TRIAL_GROWTH_FACTOR**exponent)) == 0
        sampled_pairs = _find_candidate_overlaps(
            large_group_df,
            query_items.withColumn("offered", is_sampled & F.col("offered")),
        )
        query_items = _raise_score_thresholds(
            query_items, sampled_pairs, item_sizes, top_k
        )
    return query_items


def _raise_score_thresholds(
    query_items: DataFrame,
    cooccurrences: DataFrame,
    item_sizes: LookupTable,
    top_k: int,
) -> DataFrame:
    pairs = materialize(
        cooccurrences.groupBy("low", "high").count().filter(F.col("count") > 1)
    )
    pairs = item_sizes.attach(
        item_sizes.attach(pairs, item="low"), item="high", size="other_size"
    )
    similarity = F.expr("count / (size + other_size - count)").alias("reached")
    scores = pairs.select(F.explode(F.array("low", "high")).alias("item"), similarity)
    kth_scores = top_n_per_group(scores, ["item"], [F.desc("reached")], top_k).filter(
        f"position = {top_k}"
    )
    updated_items = query_items.join(kth_scores, "item", "left").withColumn(
        "bar", F.greatest("bar", "reached")
    )
    return scratch_table(updated_items.select(query_items.columns), "seekers")


def _find_candidate_overlaps(
    large_group_df: DataFrame, query_items: DataFrame
) -> DataFrame:
    """Return large-group co-occurrences between query items and candidate (``offered``) items.

    A pair is kept if it could share two groups and reach the query item's threshold (``bar``).
    Each group's candidates are bucketed by size and split into tiles, and an item probes only tiles
    that can contain a match. The filter depends only on the pair, so all its groups are returned.
    """
    profile_cols = ["item", "groups", *PARITY_COLUMNS, "size", "bar"]
    members = materialize(
        lookup_join(
            large_group_df,
            query_items.select(*profile_cols, "offered"),
            ["item"],
            "inner",
        )
    )
    candidates = members.filter("offered").select(
        "group",
        F.pow(2, F.length(F.bin("size")) - 1).cast("long").alias("least_size"),
        *[F.col(name).alias(f"other_{name}") for name in profile_cols],
    )
    bucket_keys = ["group", "least_size"]
    tile_count = F.ceil(
        F.count("*") / settings.LARGE_GROUP_ITEMS.value(large_group_df.sparkSession)
    )
    size_buckets = LookupTable(
        candidates.groupBy(bucket_keys).agg(tile_count.alias("tiles")), bucket_keys
    )
    tiled_candidates = size_buckets.attach(candidates).withColumn(
        "tile", F.pmod(F.xxhash64("other_item"), "tiles")
    )

    # Size buckets are powers of two, so a group has at most 63 of them.
    buckets_by_group = size_buckets.table.groupBy("group").agg(
        F.collect_list(F.struct("least_size", "tiles"))
    )
    probes = materialize(
        lookup_join(
            members, buckets_by_group.toDF("group", "classes"), ["group"], "inner"
        )
        .select(*members.columns, F.inline("classes"))
        .filter(F.col("groups") >= _min_shared_groups("bar", "least_size"))
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .drop("tiles")
    )

    # A fixed partition count stops AQE from coalescing tiles with small input but large output.
    num_partitions = settings.shuffle_partitions(large_group_df.sparkSession)
    salting = SaltingPlan(probes, [*bucket_keys, "tile"])
    cooccurrences = (
        salting.spread(probes)
        .repartition(num_partitions, *salting.keys)
        .join(
            salting.copy(tiled_candidates.drop("tiles")).repartition(
                num_partitions, *salting.keys
            ),
            salting.keys,
        )
    )
    min_difference = F.greatest(
        *[F.expr(f"bit_count({name} ^ other_{name})") for name in PARITY_COLUMNS]
    )
    max_overlap = F.least(
        "groups", "other_groups", (F.expr("groups + other_groups") - min_difference) / 2
    )
    # Deduplicate pairs that qualify in both directions: only the smaller item emits the pair.
    is_duplicate = F.expr("offered AND item >= other_item") & (
        max_overlap >= _min_shared_groups("other_bar")
    )
    candidate_pairs = cooccurrences.filter(
        (max_overlap >= _min_shared_groups("bar")) & ~is_duplicate
    )
    return _normalize_pair_order(
        candidate_pairs.withColumnRenamed("other_item", "other")
    )


def _min_shared_groups(
    threshold_col: str, other_size_col: str = "other_size"
) -> Column:
    """Return the overlap (at least 2) needed to reach a Jaccard threshold, allowing for rounding."""
    overlap_ratio = F.col(threshold_col) / (1 + F.col(threshold_col)) * (1 - 1e-9)
    return F.greatest(F.lit(2), overlap_ratio * (F.col("size") + F.col(other_size_col)))


def _normalize_pair_order(cooccurrences: DataFrame) -> DataFrame:
    item_cols = ("item", "other")
    return cooccurrences.select(
        "group", F.least(*item_cols).alias("low"), F.greatest(*item_cols).alias("high")
    )
