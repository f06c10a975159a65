"""Products that are viewed or bought in the same sessions. No session is sampled or truncated."""

from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import is_event_type
from shoptrail.operators.bloom import probably_among
from shoptrail.operators.checkpoints import materialize
from shoptrail.operators.joins import LookupTable, lookup_join
from shoptrail.operators.pairs import meetings
from shoptrail.operators.ranking import top_n_per_group, with_cumulative_sums
from shoptrail.operators.skew import apply_per_key
from shoptrail.schema import SESSION_KEY


def _session_products(events: DataFrame, event_type: str) -> DataFrame:
    """Return distinct ``(group, product_id)`` rows, where ``group`` is a compact session id."""
    filtered = events.filter(is_event_type(event_type)).select(
        *SESSION_KEY, "product_id"
    )
    return materialize(apply_per_key(filtered, SESSION_KEY, _assign_session_ids))


def _assign_session_ids(rows: DataFrame, split: bool) -> DataFrame:
    """Replace the session key with a numeric surrogate key and deduplicate products per session.

    A session uses the id of its first row. Skewed sessions stay spread across partitions and get
    negative ids instead.
    """
    row_id = F.monotonically_increasing_id()
    if split:
        session_ids = (
            rows.select(SESSION_KEY).distinct().withColumn("group", -1 - row_id)
        )
        return (
            lookup_join(rows, session_ids, SESSION_KEY)
            .select("group", "product_id")
            .distinct()
        )
    session_window = Window.partitionBy(SESSION_KEY).orderBy("product_id")
    is_first = F.row_number().over(session_window) == F.rank().over(session_window)
    return (
        rows.withColumn("number", row_id)
        .withColumns(
            {"group": F.first("number").over(session_window), "is_first": is_first}
        )
        .filter("is_first")
        .select("group", "product_id")
    )


def _session_counts(session_products: DataFrame) -> DataFrame:
    return session_products.groupBy("product_id").agg(F.count("*").alias("sessions"))


def _filter_frequent_products(
    session_products: DataFrame, counts: DataFrame, item: Column
) -> DataFrame:
    """Return ``(group, item)`` for products that appear in at least two sessions.

    Other products cannot be part of a frequent pair. ``item`` is an expression over the columns
    of ``counts`` that represents the product.
    """
    frequent = counts.filter(F.col("sessions") > 1)
    session_items = lookup_join(session_products, frequent, ["product_id"], "inner")
    return session_items.select("group", item.alias("item"))


def _count_frequent_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.groupBy("low", "high")
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") > 1)
    )


def viewed_together(events: DataFrame, limit: int = 5) -> DataFrame:
    """Return each product's top co-viewed products by Jaccard similarity of their sessions.

    A pair must co-occur in at least two sessions.
    """
    viewed = _session_products(events, "view")
    # Most pairs occur only once, so count them by integer index and join the product ids back later.
    # The indices preserve product id order, because ties are broken by the smaller item.
    counts = materialize(_session_counts(viewed))
    counts, _ = with_cumulative_sums(counts, ["product_id"], {"number": F.lit(1)})
    products = LookupTable(counts, ["number"])
    session_items = _filter_frequent_products(viewed, products.table, F.col("number"))
    pairs = _count_frequent_pairs(meetings(session_items, best_partners=limit))
    for side in ("low", "high"):
        aliases = {
            "number": side,
            "product_id": f"{side}_id",
            "sessions": f"{side}_sessions",
        }
        pairs = products.attach(materialize(pairs), "inner", **aliases)

    union_size = F.col("low_sessions") + F.col("high_sessions") - F.col("shared")
    directions = [
        F.struct(
            F.col(source).alias("product_id"), F.col(target).alias("other_product_id")
        )
        for source, target in (("low_id", "high_id"), ("high_id", "low_id"))
    ]
    similarities = pairs.select(
        F.inline(F.array(*directions)),
        F.col("shared").alias("shared_sessions"),
        (F.col("shared") / union_size).alias("similarity"),
    )
    order = [F.desc("similarity"), "other_product_id"]
    return top_n_per_group(similarities, ["product_id"], order, limit).select(
        "product_id", "position", "other_product_id", "shared_sessions", "similarity"
    )


def bought_together(events: DataFrame) -> DataFrame:
    """Return product pairs and triples that occur in at least two baskets, with support and lift.

    Candidate triples are generated from pairs: (a, b, c) is frequent only if the frequent pairs
    (a, b) and (a, c) co-occur in two baskets (Zaki, "Scalable Algorithms for Association Mining",
    2000). Candidates whose pair (b, c) is infrequent are pruned before the shuffle and count.
    """
    bought = _session_products(events, "purchase")
    basket_count = F.lit(bought.select("group").distinct().count())
    # Embed the session count in each item to avoid joining it to the pairs and triples later.
    basket_items = _filter_frequent_products(
        bought, _session_counts(bought), F.struct("product_id", "sessions")
    )
    cooccurrences = materialize(meetings(basket_items))
    pairs = LookupTable(_count_frequent_pairs(cooccurrences), ["low", "high"])
    pair_items = pairs.attach(cooccurrences, "left_semi").select(
        F.struct("group", "low").alias("group"), F.struct("low", "high").alias("item")
    )
    candidates = meetings(pair_items).withColumn(
        "third", F.xxhash64("low.high", "high.high")
    )
    pair_hashes = pairs.table.select(F.xxhash64("low", "high").alias("third"))
    triples = _count_frequent_pairs(
        probably_among(candidates, pair_hashes, F.col("third"))
    )

    def score_itemsets(itemsets: DataFrame, *items: str) -> DataFrame:
        support = F.col("shared") / basket_count
        expected_support = prod(
            F.col(f"{item}.sessions") / basket_count for item in items
        )
        ids = [F.col(f"{item}.product_id") for item in items] + [
            F.lit(None).cast("string")
        ]
        return itemsets.select(
            *[ids[index].alias(f"product_{index + 1}") for index in range(3)],
            F.col("shared").alias("baskets"),
            support.alias("support"),
            (support / expected_support).alias("lift"),
        )

    return score_itemsets(pairs.table, "low", "high").unionByName(
        score_itemsets(triples, "low.low", "low.high", "high.high")
    )
