"""Behavioural user segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import FUNNEL_STEPS, count_event_type
from shoptrail.operators.checkpoints import materialize, materialize_and_measure

ACTIVITY_COLUMNS = ["sessions", "views", "carts", "purchases"]

# K-means stops once no centroid moves further than this in log space (about 1% in counts).
CONVERGENCE_TOLERANCE = 0.01


def user_activity(events: DataFrame) -> DataFrame:
    """Count each user's sessions, views, carts and purchases."""
    return events.groupBy("user_id").agg(
        F.count_distinct("user_session").alias("sessions"),
        *[count_event_type(step).alias(f"{step}s") for step in FUNNEL_STEPS],
    )


def segment_users(events: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return ``user_activity`` with a ``segment`` assigned by k-means on log-scaled counts.

    Users with identical counts are aggregated into one weighted sample, so training iterates over
    far fewer rows than there are users.
    """
    users = materialize(user_activity(events))
    # Sort so that the same seed picks the same initial centroids in every run.
    train_df, metrics = materialize_and_measure(
        users.groupBy(*ACTIVITY_COLUMNS)
        .count()
        .sortWithinPartitions(*ACTIVITY_COLUMNS),
        points=F.count("*"),
    )
    if metrics["points"] < 2:
        return users.withColumn("segment", F.lit(0))
    features = array_to_vector(F.array(*map(F.log1p, ACTIVITY_COLUMNS)))
    # The default solver fails when there are fewer distinct points than segments.
    estimator = KMeans(
        k=num_segments, solver="row", maxIter=100, tol=CONVERGENCE_TOLERANCE, seed=seed
    )
    estimator.setWeightCol("count").setPredictionCol("segment")
    model = estimator.fit(train_df.withColumn("features", features))
    return model.transform(users.withColumn("features", features)).drop("features")
