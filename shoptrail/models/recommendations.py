"""Product recommendations from a smoothed mixture of each user's categories.

The model assumes a user picks a category, then a product by its popularity in that category.
Category preferences come from the user's own history, smoothed with a shop-wide prior:

    score(user, product) = popularity * (user's weight in the category / category's weight
                                         + PRIOR_WEIGHT / shop's weight)

Within a category, the score increases with popularity for every user. The exact top products can
therefore be read from the top of a few popularity rankings: one for each category in the user's
history and one for the whole shop. No user is scored against the whole catalogue.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.functions.events import map_event_type, is_event_type, sum_columns
from shoptrail.operators.checkpoints import materialize, materialize_and_measure
from shoptrail.operators.joins import LookupTable, lookup_join
from shoptrail.operators.ranking import (
    most_frequent_per_key,
    top_n_per_group,
    with_cumulative_sums,
)

# Each user-product pair gets the weight of its furthest funnel step. Repeated events add nothing.
INTERACTION_WEIGHTS = {"view": 1, "cart": 2, "purchase": 3}

# A user's history outweighs the shop-wide prior once its total interaction weight exceeds this.
PRIOR_WEIGHT = 50

# Long slot ranges are split into chunks of this size so that several tasks can process them.
SLOTS_PER_PIECE = 1000


def recommend(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each user's top ``limit`` products, excluding those they have interacted with."""
    interactions, metrics = materialize_and_measure(
        events.filter(is_event_type(*INTERACTION_WEIGHTS))
        .groupBy("user_id", "product_id")
        .agg(F.max(map_event_type(INTERACTION_WEIGHTS)).alias("weight")),
        weight=F.sum("weight"),
    )
    products = LookupTable(_product_stats(events, interactions), ["product_id"])
    rankings = LookupTable(_rank_by_popularity(products.table), ["slot"])
    prior = PRIOR_WEIGHT / (metrics["weight"] or 1)
    slot_ranges = _candidate_slot_ranges(
        products.attach(interactions, "inner"), rankings, prior, limit
    )
    # Union interactions with the candidates so one shuffle deduplicates and drops seen products.
    unseen = (
        rankings.attach(_explode_slot_ranges(slot_ranges), "inner")
        .filter(_score() >= F.col("bar"))
        .select("user_id", "product_id", _score().alias("score"))
        .unionByName(interactions, allowMissingColumns=True)
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"), F.count("weight").alias("touched"))
        .filter(F.col("touched") == 0)
    )
    top_products = top_n_per_group(
        unseen, ["user_id"], [F.desc("score"), "product_id"], limit
    )
    return top_products.select("user_id", "position", "product_id", "score")


def _score() -> Column:
    return F.col("popularity") * F.col("affinity")


def _product_stats(events: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return each product's ``popularity`` and most frequent category."""
    categories = most_frequent_per_key(
        events, ["product_id"], "category_id", "category_id"
    )
    popularity = interactions.groupBy("product_id").agg(
        F.sum("weight").alias("popularity")
    )
    return categories.join(popularity, "product_id")


def _explode_ranking_scopes(rows: DataFrame) -> DataFrame:
    """Emit each row once per ranking scope (``shelf``): its category and the whole shop."""
    scopes = F.array(F.concat(F.lit("category "), "category_id"), F.lit("shop"))
    return rows.withColumn("shelf", F.explode(scopes)).drop("category_id")


def _rank_by_popularity(products: DataFrame) -> DataFrame:
    """Assign a global row number (``slot``), ordered by scope and then descending popularity."""
    order = ["shelf", F.desc("popularity"), "product_id"]
    return with_cumulative_sums(
        _explode_ranking_scopes(products), order, {"slot": F.lit(1)}
    )[0]


def _candidate_slot_ranges(
    interactions: DataFrame, rankings: LookupTable, prior: float, limit: int
) -> DataFrame:
    """Return, per user and scope, a range of top slots long enough for ``limit`` unseen products.

    The score at the end of any such range is a lower bound (``bar``) on the scores of the user's
    recommendations. Scopes whose top product scores below it are pruned.
    """
    scope_stats = rankings.table.groupBy("shelf").agg(
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
        F.max("popularity").alias("top_popularity"),
        F.sum("popularity").alias("shelf_weight"),
    )
    user_scopes = (
        _explode_ranking_scopes(interactions)
        .groupBy("user_id", "shelf")
        .agg(*sum_columns("weight"), F.count("*").alias("touched"))
    )
    user_share = F.when(
        F.col("shelf") != "shop", F.col("weight") / F.col("shelf_weight")
    )
    slot_ranges = lookup_join(user_scopes, scope_stats, ["shelf"], "inner").withColumns(
        {
            "affinity": F.zeroifnull(user_share) + prior,
            "slot": F.col("first_slot") + F.col("touched") + limit - 1,
        }
    )
    # A scope with too few products does not contain the end slot and gives no lower bound.
    return (
        rankings.attach(materialize(slot_ranges), shelf="shelf_at_end")
        .withColumn(
            "bar",
            F.when(F.col("shelf_at_end") == F.col("shelf"), _score()).otherwise(0.0),
        )
        .withColumn("bar", F.max("bar").over(Window.partitionBy("user_id")))
        .filter(F.col("top_popularity") * F.col("affinity") >= F.col("bar"))
        .withColumn("last_slot", F.least("last_slot", "slot"))
        .select("user_id", "affinity", "bar", "first_slot", "last_slot")
    )


def _explode_slot_ranges(slot_ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per ``slot``."""
    chunk_starts = F.sequence("first_slot", "last_slot", F.lit(SLOTS_PER_PIECE))
    chunk_end = F.least("last_slot", F.col("start") + SLOTS_PER_PIECE - 1)
    num_partitions = settings.shuffle_partitions(slot_ranges.sparkSession)
    chunks = slot_ranges.withColumn("start", F.explode(chunk_starts)).repartition(
        num_partitions, "user_id", "start"
    )
    return materialize(chunks).select(
        "user_id",
        "affinity",
        "bar",
        F.explode(F.sequence("start", chunk_end)).alias("slot"),
    )
