"""Price sensitivity of purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import count_event_type, sum_columns
from shoptrail.schema import TOP_CATEGORY


def price_sensitivity(events: DataFrame) -> DataFrame:
    """Estimate the slope of purchase probability on log price for each top-level category.

    An observation is a product in a session, at the lowest positive price shown there. Each
    product has its own intercept (a fixed effect), so expensive products are not compared with
    cheap ones. The fit therefore needs only within-product variance and covariance.
    """
    observations = (
        events.filter(F.col("price") > 0)
        .groupBy(TOP_CATEGORY, "product_id", "user_session")
        .agg(
            F.log(F.min("price")).alias("log_price"),
            (count_event_type("purchase") > 0).cast("double").alias("bought"),
        )
    )
    count = F.count("*")
    is_repriced = F.min("log_price") < F.max("log_price")
    return (
        observations.groupBy(TOP_CATEGORY, "product_id")
        .agg(
            count.alias("observations"),
            F.when(is_repriced, count * F.var_pop("log_price")).alias("variation"),
            F.when(is_repriced, count * F.covar_pop("log_price", "bought")).alias(
                "covariation"
            ),
        )
        .groupBy(TOP_CATEGORY)
        .agg(
            *sum_columns("observations"),
            F.count("variation").alias("repriced_products"),
            F.try_divide(F.sum("covariation"), F.sum("variation")).alias("slope"),
        )
    )
