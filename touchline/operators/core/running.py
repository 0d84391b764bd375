"""Skew-resistant running aggregates over ordered groups of any size.

A window partitioned by team or by match sorts the entire largest group in a single task. This module instead
range-partitions the rows into evenly sized slices and computes each aggregate within a slice. Only the first and last
group of a slice can span slices, so at most two rows of partial state per slice have to be carried over.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    inline,
    least,
    lit,
    log2,
    max_by,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from touchline.functions.text import ColumnOrName
from touchline.operators.core.relational import skew_aware_join
from touchline.sources.scratch import checkpoint


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial states over consecutive row ranges can be merged.

    ``up_to(window, offset)`` computes the state of a slice up to the given offset from the current row,
    ``extend(earlier, later)`` merges two states, and ``value`` converts a state to the final result.
    """

    up_to: Callable[[WindowSpec, int], Column]
    extend: Callable[[Column, Column], Column]
    value: Callable[[Column], Column] = lambda state: state


def total(amount: Column) -> RunningAggregate:
    """Return a running sum of an integer column, which is 0 for an empty frame."""
    return RunningAggregate(
        up_to=lambda window, end: coalesce(
            F.sum(amount).over(_cumulative_frame(window, end)), lit(0)
        ),
        extend=lambda earlier, later: earlier + later,
    )


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Return a running minimum, which is null for an empty frame."""
    return RunningAggregate(
        up_to=lambda window, end: F.min(value).over(_cumulative_frame(window, end)),
        extend=least,
    )


def last_n(value: ColumnOrName, count: int) -> RunningAggregate:
    """Collect the last ``count`` values into an array, oldest first. The values must not be null."""

    def merge_states(earlier: Column, later: Column) -> Column:
        combined = concat(earlier, later)
        return when(size(combined) > count, F.slice(combined, -count, count)).otherwise(
            combined
        )

    return RunningAggregate(
        lambda window, end: collect_list(value).over(
            window.rowsBetween(end - count + 1, end)
        ),
        merge_states,
    )


def streak(condition: Column) -> RunningAggregate:
    """Count the consecutive rows at the end of the frame that satisfy the condition."""

    def compute_state(window: WindowSpec, end: int) -> Column:
        last_reset = F.max(when(~condition, col("_position"))).over(
            _cumulative_frame(window, end)
        )
        length = col("_position").cast("long") + end - coalesce(last_reset, lit(0))
        return struct(length.alias("length"), last_reset.isNull().alias("unbroken"))

    def merge_states(earlier: Column, later: Column) -> Column:
        merged = earlier.withField("length", earlier["length"] + later["length"])
        return when(later["unbroken"], merged).otherwise(later)

    return RunningAggregate(compute_state, merge_states, lambda state: state["length"])


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: Mapping[str, RunningAggregate],
    *,
    include_current: bool,
) -> DataFrame:
    """Add a column for each running aggregate, computed per group. ``order_by`` must have no ties within a group."""
    # Range boundaries are sampled, so checkpoint to give every branch of the plan below the same slices.
    sliced_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    local_states_df = _with_running_summary(
        sliced_df, window, aggregates, 0 if include_current else -1
    )
    preceding_states_df = broadcast(
        _preceding_slice_summaries(sliced_df, keys, window, aggregates)
    )
    merged_state = _merge_summaries(aggregates, col("_carried"), col("_summary"))
    return (
        skew_aware_join(
            local_states_df, preceding_states_df, [*keys, "_slice"], nulls_match=True
        )
        .withColumn(
            "_summary",
            when(col("_carried").isNull(), col("_summary")).otherwise(merged_state),
        )
        .withColumns(
            {
                name: aggregate.value(col("_summary")[name])
                for name, aggregate in aggregates.items()
            }
        )
        .drop("_slice", "_position", "_summary", "_carried")
    )


def _preceding_slice_summaries(
    sliced_df: DataFrame,
    keys: Sequence[str],
    window: WindowSpec,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """For each slice that continues a group, return the group's merged state from all preceding slices."""
    group_key = struct(*keys)
    boundary_groups_df = (
        sliced_df.groupBy("_slice")
        .agg(array(F.min(group_key), F.max(group_key)).alias("groups"))
        .select("_slice", inline("groups"))
    )
    boundary_rows_df = skew_aware_join(
        sliced_df,
        broadcast(boundary_groups_df),
        [*keys, "_slice"],
        "left_semi",
        nulls_match=True,
    )
    slice_states_df = (
        _with_running_summary(boundary_rows_df, window, aggregates, 0)
        .groupBy(*keys, "_slice")
        .agg(max_by("_summary", "_position").alias("_summary"))
    )
    group_states_df = slice_states_df.groupBy(*keys).agg(
        sort_array(collect_list(struct("_slice", "_summary"))).alias("_ends")
    )

    def prefix_scan_step(states: Column, exponent: Column) -> Column:
        """Double the number of slices each state covers, so that scanning n slices takes O(n log n) merges."""
        stride = F.pow(2, exponent).cast("int")

        def merge_preceding(state: Column, index: Column) -> Column:
            return when(
                index >= stride,
                _merge_summaries(aggregates, get(states, index - stride), state),
            ).otherwise(state)

        return transform(states, merge_preceding)

    prefix_states = F.aggregate(
        sequence(lit(0), log2(size("_ends")).cast("int")),
        "_ends._summary",
        prefix_scan_step,
    )
    shifted_df = group_states_df.select(
        *keys,
        expr("slice(_ends._slice, 2, size(_ends)) AS _slice"),
        prefix_states.alias("_carried"),
    )
    return shifted_df.select(*keys, inline(arrays_zip("_slice", "_carried"))).filter(
        "_slice IS NOT NULL"
    )


def _with_running_summary(
    df: DataFrame,
    window: WindowSpec,
    aggregates: Mapping[str, RunningAggregate],
    end: int,
) -> DataFrame:
    state = struct(
        *[
            aggregate.up_to(window, end).alias(name)
            for name, aggregate in aggregates.items()
        ]
    )
    return df.withColumn("_position", row_number().over(window)).withColumn(
        "_summary", state
    )


def _merge_summaries(
    aggregates: Mapping[str, RunningAggregate], earlier: Column, later: Column
) -> Column:
    return struct(
        *[
            aggregate.extend(earlier[name], later[name]).alias(name)
            for name, aggregate in aggregates.items()
        ]
    )


def _cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)
