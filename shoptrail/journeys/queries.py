"""Customer journey queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.journeys import baskets, funnels, identity, navigation, sessions
from shoptrail.sources.tables import cleaned_events


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's entry, exit, duration, activity and revenue."""
    return sessions.session_summary(cleaned_events(spark, data_dir))


def sessionize_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits, splitting on gaps of more than 30 minutes."""
    return sessions.visits(cleaned_events(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that viewed, then carted, then purchased each product."""
    return funnels.ordered_funnel(cleaned_events(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abandoned cart items and whether the user purchased them within a week."""
    return funnels.abandoned_carts(cleaned_events(spark, data_dir))


def purchase_view_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to views in the preceding week, across sessions."""
    return funnels.view_attribution(cleaned_events(spark, data_dir))


def viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-viewed products for each product."""
    return baskets.viewed_together(cleaned_events(spark, data_dir))


def bought_together_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs and triples bought in the same session, with support and lift."""
    return baskets.bought_together(cleaned_events(spark, data_dir))


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common three-step paths through top-level categories."""
    return navigation.top_routes(cleaned_events(spark, data_dir))


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over the transitions between product views."""
    return navigation.product_pagerank(cleaned_events(spark, data_dir))


def product_purchase_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that browsing from each product page leads to a purchase."""
    return navigation.purchase_chance(cleaned_events(spark, data_dir))


def user_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user ids that are connected by shared sessions."""
    return identity.identity_clusters(cleaned_events(spark, data_dir))


def suspected_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose peak event rate suggests automated traffic."""
    return identity.suspected_crawlers(cleaned_events(spark, data_dir))
