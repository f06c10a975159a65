"""Clickstream path analysis across categories and products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import is_event_type, sum_columns
from shoptrail.journeys.sessions import with_first_purchase
from shoptrail.operators.checkpoints import materialize
from shoptrail.operators.graphs import propagate
from shoptrail.operators.joins import LookupTable
from shoptrail.operators.scans import collapse_runs, with_lag_lead
from shoptrail.operators.skew import apply_per_key
from shoptrail.schema import SESSION_KEY, TOP_CATEGORY

VIEW_ORDER = ["event_time", "product_id"]


def view_steps(events: DataFrame) -> DataFrame:
    """Return each session's distinct views with their ``previous_product`` and ``next_product``."""
    views = events.filter(is_event_type("view")).select(*SESSION_KEY, *VIEW_ORDER)
    return apply_per_key(views, SESSION_KEY, _add_adjacent_views)


def _add_adjacent_views(views: DataFrame, split: bool) -> DataFrame:
    lag_cols = {"previous_product": "product_id"}
    lead_cols = {"next_product": "product_id"}
    return with_lag_lead(
        views.distinct(), SESSION_KEY, VIEW_ORDER, lag_cols, lead_cols, split
    )


def top_routes(events: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top three-step category paths by session count, with converting session counts.

    Paths use top-level categories. Consecutive events in the same category count as one step.
    """
    path_cols = ["step_1", "step_2", "step_3"]
    order = ["event_time", "step_2"]

    def count_session_paths(df: DataFrame, split: bool) -> DataFrame:
        event_counts = (
            with_first_purchase(df, split)
            .groupBy(*SESSION_KEY, "purchased", *order)
            .count()
        )
        category_runs = collapse_runs(
            event_counts, SESSION_KEY, order, "step_2", "count", split
        )
        lag_cols = {"step_1": "step_2"}
        lead_cols = {"step_3": "step_2"}
        return (
            with_lag_lead(category_runs, SESSION_KEY, order, lag_cols, lead_cols, split)
            .dropna(subset=path_cols)
            .groupBy(*SESSION_KEY, "purchased", *path_cols)
            .agg(F.count("*").alias("occurrences"))
        )

    df = events.select(
        *SESSION_KEY, "event_time", "event_type", F.col(TOP_CATEGORY).alias("step_2")
    )
    return (
        apply_per_key(df, SESSION_KEY, count_session_paths)
        .groupBy(*path_cols)
        .agg(
            *sum_columns("occurrences"),
            F.count("*").alias("sessions"),
            F.count_if("purchased").alias("buying_sessions"),
        )
        .orderBy(F.desc("sessions"), *path_cols)
        .limit(limit)
    )


def product_pagerank(
    events: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank of viewed products over the graph of within-session transitions.

    Scores sum to 1: rank lost to damping and dangling nodes is redistributed over all products.
    """
    transitions = materialize(
        view_steps(events)
        .groupBy("product_id", F.nullif("next_product", "product_id").alias("target"))
        .count()
    )
    edges = transitions.filter(F.isnotnull("target"))
    out_degrees = LookupTable(
        transitions.groupBy("product_id").agg(
            F.sum(F.when(F.isnotnull("target"), F.col("count"))).alias("outbound")
        ),
        ["product_id"],
    )
    scores = propagate(
        out_degrees.table.select(
            F.col("product_id").alias("node"), F.lit(0.0).alias("base")
        ),
        out_degrees.attach(edges, "inner").select(
            F.col("product_id").alias("sender"),
            F.col("target").alias("receiver"),
            (F.col("count") / F.col("outbound") * damping).alias("weight"),
        ),
        iterations,
        total=1.0,
    )
    in_degrees = (
        edges.groupBy("target").agg(F.sum("count")).toDF("product_id", "inbound_moves")
    )
    ranked = scores.toDF("product_id", "score").join(in_degrees, "product_id", "left")
    return ranked.fillna(0, ["inbound_moves"])


def purchase_chance(events: DataFrame, steps: int = 10) -> DataFrame:
    """Compute the probability of a purchase within ``steps`` transitions from each product.

    The views before each session's first purchase form a Markov chain, in which the last view
    transitions to one of two absorbing states: purchase or exit.
    """

    def get_pre_purchase_views(df: DataFrame, split: bool) -> DataFrame:
        views = with_first_purchase(df, split).filter("precede")
        return _add_adjacent_views(
            views.select(*SESSION_KEY, *VIEW_ORDER, "purchased"), split
        )

    df = events.filter(is_event_type("view", "purchase")).select(
        *SESSION_KEY, *VIEW_ORDER, "event_type"
    )
    transitions = materialize(
        apply_per_key(df, SESSION_KEY, get_pre_purchase_views)
        .groupBy("product_id", "next_product")
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.isnull("next_product") & F.col("purchased")).alias("buys"),
        )
    )
    product_totals = LookupTable(
        transitions.groupBy("product_id").agg(
            F.sum("count").alias("moves"), *sum_columns("buys")
        ),
        ["product_id"],
    )
    edges = transitions.filter(F.isnotnull("next_product")).drop("buys")
    # Propagate along reversed edges. The base value, an immediate purchase, covers the first step.
    probabilities = propagate(
        product_totals.table.select(
            F.col("product_id").alias("node"),
            (F.col("buys") / F.col("moves")).alias("base"),
        ),
        product_totals.attach(edges, "inner").select(
            F.col("next_product").alias("sender"),
            F.col("product_id").alias("receiver"),
            (F.col("count") / F.col("moves")).alias("weight"),
        ),
        steps - 1,
    ).toDF("product_id", "purchase_chance")
    return product_totals.table.drop("buys").join(probabilities, "product_id")
