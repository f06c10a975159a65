"""Ordinary least squares for any number of groups at once, in a single aggregation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A feature is dropped when earlier features leave at most this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-10


def fit_least_squares(
    df: DataFrame, keys: list[str], features: Mapping[str, Column], label: str
) -> DataFrame:
    """Regress ``label`` on the features for each group, with an intercept and no regularization.

    Returns the keys, ``points``, ``label_mean``, ``intercept`` and one weight column named after
    each feature. Spark aggregates each group's covariances, and column expressions solve the normal
    equations. Constant or collinear features get weight 0, so one observation is enough for a fit.
    """
    feature_names = list(features)
    num_features = len(feature_names)
    variables = [*features.values(), F.col(label)]
    # The upper triangle of the covariance matrix, with the label as its last column.
    cells = {
        (r, c): f"_cell_{r}_{c}"
        for r in range(num_features)
        for c in range(r, num_features + 1)
    }

    def divide_by_pivot(value: str, row: int) -> str:
        pivot = cells[row, row]
        return f"if({pivot} > _variance_{row} * {COLLINEARITY_TOLERANCE}, ({value}) / {pivot}, 0)"

    equations_df = (
        df.groupBy(*keys)
        .agg(
            F.count("*").alias("points"),
            F.avg(label).alias("label_mean"),
            *[
                F.avg(variables[row]).alias(f"_mean_{row}")
                for row in range(num_features)
            ],
            *[
                F.var_pop(variables[row]).alias(f"_variance_{row}")
                for row in range(num_features)
            ],
            *[
                F.covar_pop(variables[r], variables[c]).alias(cells[r, c])
                for r, c in cells
            ],
        )
        .filter("points > 0")
    )
    for row in range(num_features - 1):
        reduced_cells = {
            cell: F.expr(
                f"{cell} - "
                + divide_by_pivot(f"{cells[row, r]} * {cells[row, c]}", row)
            )
            for (r, c), cell in cells.items()
            if r > row
        }
        equations_df = equations_df.withColumns(reduced_cells)
    for row in reversed(range(num_features)):
        solved_terms = [
            f"{cells[row, col]} * `{feature_names[col]}`"
            for col in range(row + 1, num_features)
        ]
        weight = divide_by_pivot(
            " - ".join([cells[row, num_features], *solved_terms]), row
        )
        equations_df = equations_df.withColumn(feature_names[row], F.expr(weight))
    mean_terms = [f"`{name}` * _mean_{row}" for row, name in enumerate(feature_names)]
    intercept = F.expr(" - ".join(["label_mean", *mean_terms])).alias("intercept")
    return equations_df.select(*keys, "points", "label_mean", intercept, *feature_names)


def predict_linear(features: Mapping[str, Column]) -> Column:
    """Return the prediction for a row that holds both the fitted weights and the feature inputs."""
    return sum(
        (F.col(name) * value for name, value in features.items()), F.col("intercept")
    )
