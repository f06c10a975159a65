"""Purchase propensity model for sessions."""

from datetime import date
from operator import mul

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.dates import utc_date
from shoptrail.functions.events import is_event_type
from shoptrail.journeys.sessions import with_first_purchase
from shoptrail.operators.checkpoints import materialize, materialize_and_measure
from shoptrail.operators.skew import apply_per_key
from shoptrail.schema import SESSION_KEY

# Maps each count feature to the event type it counts.
FEATURE_EVENT_TYPES = {"views": "view", "carts": "cart", "removals": "remove_from_cart"}


def session_signals(events: DataFrame) -> DataFrame:
    """Return each session's start date, pre-purchase event counts and ``purchased`` label.

    Events from the first purchase onwards are not counted, to avoid target leakage.
    """
    conditions = {
        name: F.col("precede") & is_event_type(kind)
        for name, kind in FEATURE_EVENT_TYPES.items()
    }

    def aggregate_sessions(df: DataFrame, split: bool) -> DataFrame:
        return (
            with_first_purchase(df, split)
            .groupBy(SESSION_KEY)
            .agg(
                utc_date(F.min("event_time")).alias("started_on"),
                *[
                    F.count_if(condition).alias(name)
                    for name, condition in conditions.items()
                ],
                F.bool_or("purchased").alias("purchased"),
            )
        )

    return apply_per_key(
        events.select(*SESSION_KEY, "event_time", "event_type"),
        SESSION_KEY,
        aggregate_sessions,
    )


def _features() -> list[Column]:
    """Build the model's feature expressions.

    Counts are log-scaled for diminishing returns. The interaction term lets views have a different
    effect when the cart is not empty.
    """
    has_cart_items = (F.col("carts") > F.col("removals")).cast("double")
    has_no_views = (F.col("views") == 0).cast("double")
    log_counts = [F.log1p(name) for name in FEATURE_EVENT_TYPES]
    return [
        *log_counts,
        has_no_views,
        has_cart_items,
        has_cart_items * F.log1p("views"),
    ]


def score_sessions(events: DataFrame, train_before: date) -> DataFrame:
    """Predict the purchase ``probability`` of each session starting on or after ``train_before``.

    A logistic regression is fitted on the earlier sessions. Sessions with the same counts and label
    are aggregated into one weighted sample, so the training set barely grows with traffic.
    Unless it contains both classes, every session gets the Laplace-smoothed purchase rate.
    """
    sessions = materialize(session_signals(events))
    is_training = F.col("started_on") < F.lit(train_before)
    scoring_df = sessions.filter(~is_training).drop("started_on")
    train_df, metrics = materialize_and_measure(
        sessions.filter(is_training)
        .groupBy(*FEATURE_EVENT_TYPES, F.col("purchased").cast("int").alias("label"))
        .agg(F.count("*").alias("weight")),
        sessions=F.sum("weight"),
        buying=F.sum(F.col("weight") * F.col("label")),
    )
    positives = metrics["buying"] or 0
    total = metrics["sessions"] or 0
    if positives in (0, total):
        return scoring_df.withColumn(
            "probability", F.lit((positives + 1) / (total + 2))
        )
    features = _features()
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=50, tol=1e-5
    )
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(F.array(*features)))
    )
    log_odds = model.intercept + sum(
        map(mul, features, model.coefficients.toArray().tolist())
    )
    return scoring_df.withColumn("probability", 1 / (1 + F.exp(-log_odds)))
