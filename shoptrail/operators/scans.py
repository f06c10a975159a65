"""Skew-resistant window operations that avoid processing all rows of a key in one task.

A window partitioned by user, session or product sends all rows of a crawler or a best seller to
a single task. These operators split each key's ordered rows into blocks and process them in
parallel. To merge the results, one or two rows per block are regrouped under a null block id. Keys
that ``skew.apply_per_key`` finds to be small are passed with ``split=False`` and use plain windows.

Keys and order columns must not be null. Unless a block is given, the first order column is a
timestamp, and blocks are ``spark.shoptrail.timeBlockSeconds`` long. Callers deduplicate rows
beforehand, so a block holds at most the distinct events of one key in those few minutes.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.functions.dates import add_seconds, time_bucket
from shoptrail.functions.numbers import magnitude_bucket
from shoptrail.operators.joins import lookup_join

PRECEDING_ROWS = (Window.unboundedPreceding, -1)
ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


class RunningAggregate(NamedTuple):
    """An aggregate of one column from the key's first row (last, if backward) to each row."""

    column: str
    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]
    backward: bool

    def along(self, window: WindowSpec, *order_by: str) -> WindowSpec:
        """Order ``window`` by the given columns, in the direction of the scan."""
        return window.orderBy(*map(F.desc if self.backward else F.asc, order_by))

    def over(self, window: WindowSpec, carry: Column) -> Column:
        """Aggregate over ``window`` and merge in ``carry``, the aggregate of all earlier rows."""
        return self.merge(carry, self.aggregate(self.column).over(window))


def running_sum(column: str, backward: bool = False) -> RunningAggregate:
    return RunningAggregate(
        column, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b), backward
    )


def running_min(column: str, backward: bool = False) -> RunningAggregate:
    return RunningAggregate(column, F.min, F.least, backward)


def running_max(column: str, backward: bool = False) -> RunningAggregate:
    return RunningAggregate(column, F.max, F.greatest, backward)


def with_total(
    df: DataFrame, keys: list[str], name: str, agg_expr: Column, split: bool = True
) -> DataFrame:
    """Add column ``name`` with ``agg_expr`` evaluated over all rows of the key."""
    if not split:
        return df.withColumn(name, agg_expr.over(Window.partitionBy(*keys)))
    totals = df.groupBy(*keys).agg(agg_expr.alias(name)).filter(F.isnotnull(name))
    return lookup_join(df, totals, keys)


def with_running_aggregates(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    aggregates: Mapping[str, RunningAggregate],
    block: Column | None = None,
    split: bool = True,
) -> DataFrame:
    """Add one column per running aggregate. Each value includes the current row and its ties.

    ``block`` must be non-decreasing along ``order_by``. The first row of each block holds the
    block's totals, and a window over those rows computes the carry from the key's preceding blocks.
    """
    if not split:
        key_window = Window.partitionBy(*keys)
        no_carry = F.lit(None)
        return df.withColumns(
            {
                name: agg.over(agg.along(key_window, *order_by), no_carry)
                for name, agg in aggregates.items()
            }
        )
    block_window = Window.partitionBy(*keys, "_block")
    # Break ties on all columns so that a retried task selects the same first row.
    ordered_window = block_window.orderBy(
        *order_by, *[name for name in df.columns if name not in order_by]
    )
    is_first_row = F.col("_envoy")
    cross_block_window = Window.partitionBy(*keys, "_home")
    totals, carries, results = {}, {}, {}
    for name, agg in aggregates.items():
        preceding_blocks = agg.along(cross_block_window, "_block").rowsBetween(
            *PRECEDING_ROWS
        )
        running_window = agg.along(block_window, *order_by)
        total = agg.aggregate(agg.column).over(ordered_window.rowsBetween(*ALL_ROWS))
        carry = F.max(name).over(running_window.rowsBetween(*ALL_ROWS))
        totals[name] = F.when(is_first_row, total)
        carries[name] = F.when(is_first_row, agg.aggregate(name).over(preceding_blocks))
        results[name] = agg.over(running_window, carry)
    return (
        df.withColumn("_block", _time_blocks(df, order_by) if block is None else block)
        .withColumn("_envoy", F.row_number().over(ordered_window) == 1)
        .withColumns({**totals, "_home": F.when(~is_first_row, F.col("_block"))})
        .withColumns(carries)
        .withColumns(results)
        .select(*df.columns, *aggregates)
    )


def with_lag_lead(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    lag_cols: Mapping[str, str] | None = None,
    lead_cols: Mapping[str, str] | None = None,
    split: bool = True,
) -> DataFrame:
    """Add one-row ``lag`` and ``lead`` columns; both mappings are ``{new column: source column}``.

    No two rows of a key may tie in ``order_by``.
    """
    blocks, block_window = _partition_into_blocks(df, keys, order_by, split)
    local_exprs, boundary_exprs = {}, {}
    for shift_fn, boundary_col, mapping in (
        (F.lag, "_first", lag_cols),
        (F.lead, "_last", lead_cols),
    ):
        for name, source in (mapping or {}).items():
            local_exprs[name] = shift_fn(source).over(block_window)
            boundary_exprs[name] = F.when(
                F.col(boundary_col), local_exprs[name]
            ).otherwise(F.col(name))
    blocks = blocks.withColumns(local_exprs)
    if not split:
        return blocks
    return (
        _group_block_boundaries(blocks, block_window)
        .withColumns(boundary_exprs)
        .select(*df.columns, *local_exprs)
    )


def collapse_runs(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    value_col: str,
    weight_col: str,
    split: bool = True,
) -> DataFrame:
    """Keep the first row of each run of equal values, with ``weight_col`` summed over the run.

    No two rows of a key may tie in ``order_by``, and ``value_col`` must not be null.
    """
    blocks, block_window = _partition_into_blocks(df, keys, order_by, split)
    is_repeat = F.lag(value_col).over(block_window).eqNullSafe(F.col(value_col))

    def collapse(input_df: DataFrame, continues_run: Column) -> DataFrame:
        helper_cols = {
            "_continues": continues_run,
            "_before": F.zeroifnull(
                F.sum(weight_col).over(block_window.rowsBetween(*PRECEDING_ROWS))
            ),
            "_total": F.sum(weight_col).over(block_window.rowsBetween(*ALL_ROWS)),
        }
        run_weight = F.coalesce(F.lead("_before").over(block_window), "_total") - F.col(
            "_before"
        )
        return (
            input_df.withColumns(helper_cols)
            .filter(~F.col("_continues"))
            .withColumn(weight_col, run_weight)
        )

    runs = collapse(blocks, is_repeat)
    if split:
        runs = collapse(
            _group_block_boundaries(runs, block_window), F.col("_first") & is_repeat
        )
    return runs.select(df.columns)


def with_next_event(
    df: DataFrame,
    time_col: str,
    events: DataFrame,
    keys: list[str],
    within: int,
    name: str,
) -> DataFrame:
    """As-of join: add the key's first ``event_time`` from ``time_col`` to ``within`` seconds later.

    Rows and events are unioned into one timeline, so cost scales with their sum, not their product.
    """
    event_times = events.select(*keys, F.col("event_time").alias(time_col)).distinct()
    timeline = df.unionByName(
        event_times.withColumn("_mark", F.col(time_col)), allowMissingColumns=True
    )
    return (
        with_running_aggregates(
            timeline, keys, [time_col], {name: running_min("_mark", backward=True)}
        )
        .filter(F.isnull("_mark"))
        .withColumn(
            name, F.when(F.col(name) <= add_seconds(time_col, within), F.col(name))
        )
        .select(*df.columns, name)
    )


def with_quantile_band(
    histogram: DataFrame,
    keys: list[str],
    value_col: str,
    weight_col: str,
    num_bands: int,
) -> DataFrame:
    """Add ``band``: 1 + floor(num_bands * weight of all lower values / total weight of the key).

    ``histogram`` has one row per key and value, so equal values share a band.
    """
    aggregates = {
        "_up_to": running_sum(weight_col),
        "_from": running_sum(weight_col, backward=True),
    }
    weight_below = F.col("_up_to") - F.col(weight_col)
    band = (
        F.call_function("div", weight_below * num_bands, weight_below + F.col("_from"))
        + 1
    )
    return (
        with_running_aggregates(
            histogram,
            keys,
            [value_col],
            aggregates,
            block=magnitude_bucket(F.col(value_col)),
        )
        .withColumn("band", band.cast("int"))
        .drop(*aggregates)
    )


def _time_blocks(df: DataFrame, order_by: list[str]) -> Column:
    return time_bucket(settings.TIME_BLOCK_SECONDS.value(df.sparkSession), order_by[0])


def _partition_into_blocks(
    df: DataFrame, keys: list[str], order_by: list[str], split: bool
) -> tuple[DataFrame, WindowSpec]:
    """Return the rows and an ordered per-block window. Without ``split``, each key is one block."""
    if not split:
        return df, Window.partitionBy(*keys).orderBy(*order_by)
    blocks = df.withColumn("_block", _time_blocks(df, order_by))
    return blocks, Window.partitionBy(*keys, "_block").orderBy(*order_by)


def _group_block_boundaries(blocks: DataFrame, block_window: WindowSpec) -> DataFrame:
    """Flag the ``_first`` and ``_last`` row of each block and move both to the null block."""
    boundary_flags = {
        "_first": F.lag("_block").over(block_window).isNull(),
        "_last": F.lead("_block").over(block_window).isNull(),
    }
    is_interior = ~F.col("_first") & ~F.col("_last")
    return blocks.withColumns(boundary_flags).withColumn(
        "_block", F.when(is_interior, F.col("_block"))
    )
