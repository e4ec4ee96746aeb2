"""Compute the exact median of all preceding values in an ordered group.

Spark has no incremental median, so Spark partitions and sorts the rows and pandas applies a
rolling window. Large groups are split into slices, which don't need their full history: ``m`` new
values shift the median by at most ``m / 2`` positions, and trimming the same number of values from
both ends leaves it unchanged. Each slice is therefore seeded with only the ``m + 3`` central prior
values. A run is the unit pandas processes: an unsplit group, or one slice and its seeds.

Seeds are propagated down a tree. Each node covers a range of slices and derives the seeds of its
children (at most ``fan_out`` partitions) from its own seeds and values, so no step is quadratic in
the number of slices.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pandas.api.indexers import BaseIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lakepub.functions.numbers import finite_or_null
from lakepub.functions.values import ColumnOrName
from lakepub.operators.lookup import lookup_join
from lakepub.operators.running import (
    WindowFrame,
    RunningAggregate,
    with_running_aggregates,
)
from lakepub.operators.skew import null_safe_join
from lakepub.scratch import materialize

# Session config key: the maximum number of rows, including seeds, that a task holds for one run.
MAX_RUN_ROWS = "spark.lakepub.median.maxRunRows"
_DEFAULT_MAX_RUN_ROWS = 1_000_000

FAN_OUT = 256

_PART = "_part"


def with_prior_median(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    value_col: ColumnOrName,
    output_col: str,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Add the median of the finite values in strictly preceding rows, or null if there are none."""
    max_run_rows = int(
        df.sparkSession.conf.get(MAX_RUN_ROWS, str(_DEFAULT_MAX_RUN_ROWS))
    )
    values_df = df.withColumn("_value", finite_or_null(value_col).cast("double"))
    large_group_counts_df = (
        df.groupBy(*group_cols).count().where(F.col("count") > max_run_rows)
    )
    max_group_size = large_group_counts_df.agg(F.max("count")).first()[0]
    runs_df = values_df.withColumns({_PART: F.lit(0), "_is_seed": F.lit(False)})
    if max_group_size:
        large_group_keys_df = materialize(large_group_counts_df.select(*group_cols))
        large_groups_df = lookup_join(
            values_df, large_group_keys_df, group_cols, "left_semi"
        )
        sliced_df = _build_seeded_slices(
            large_groups_df,
            group_cols,
            order,
            max_group_size,
            (max_run_rows - 3) // 2,
            fan_out,
        )
        runs_df = lookup_join(
            runs_df, large_group_keys_df, group_cols, "left_anti"
        ).unionByName(sliced_df)

    run_order = [~F.col("_is_seed"), *order]
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols, _PART).orderBy(*run_order)
    )
    schema = StructType([*df.schema.toNullable(), StructField("_median", DoubleType())])
    return (
        runs_df.withColumn("_starts_run", row_number == 1)
        .sortWithinPartitions(*group_cols, _PART, *run_order)
        .select(*df.columns, "_value", "_starts_run", "_is_seed")
        .mapInArrow(_add_prior_medians, schema)
        .withColumnRenamed("_median", output_col)
    )


def _build_seeded_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    max_group_size: int,
    slice_size: int,
    fan_out: int,
) -> DataFrame:
    """Assign each row a slice index in ``_PART`` and append the seed rows for each slice."""
    indexed_df = with_running_aggregates(
        df, group_cols, order, {"_place": _running_row_count(WindowFrame.BEFORE)}
    )
    sliced_df = materialize(
        indexed_df.select(*df.columns, F.expr(f"_place DIV {slice_size}").alias(_PART))
    )
    level_widths = [1]
    while level_widths[0] * fan_out * slice_size < max_group_size:
        level_widths.insert(0, level_widths[0] * fan_out)

    values_df = sliced_df.select(*group_cols, _PART, "_value")
    seeds_df = values_df.limit(0)
    for width in level_widths:
        level_df = values_df.withColumn(_PART, F.expr(f"{_PART} DIV {width}"))
        level_df = level_df.withColumn("_stretch", F.expr(f"{_PART} DIV {fan_out}"))
        # Treat a parent's seeds as a partition immediately before its first child.
        parent_seeds_df = seeds_df.withColumns(
            {"_stretch": F.col(_PART), _PART: F.col(_PART) * fan_out - 1}
        )
        seeds_df = _compute_seeds(
            level_df, parent_seeds_df, [*group_cols, "_stretch"]
        ).select(*values_df.columns)
    return sliced_df.withColumn("_is_seed", F.lit(False)).unionByName(
        seeds_df.withColumn("_is_seed", F.lit(True)), allowMissingColumns=True
    )


def _running_row_count(frame: WindowFrame) -> RunningAggregate:
    return RunningAggregate("count", F.lit(1), frame)


def _compute_seeds(
    level_df: DataFrame, parent_seeds_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the central prior values for each partition.

    Values are bucketed by rank, using as many buckets as there are partitions. Each partition is
    joined only to the buckets around its prior median, then the exact seeds are selected by rank.
    """
    partition_counts_df = materialize(
        level_df.groupBy(*group_cols, _PART).agg(F.count("_value").alias("_own"))
    )
    num_buckets = (
        partition_counts_df.groupBy(*group_cols).count().agg(F.max("count")).first()[0]
    )
    values_df = materialize(
        level_df.unionByName(parent_seeds_df).where(F.isnotnull("_value"))
    )
    rank_aggs = {
        "_rank": _running_row_count(WindowFrame.BEFORE),
        "_all": _running_row_count(WindowFrame.WHOLE),
    }
    bucket_col = F.expr(f"_rank * {num_buckets} DIV _all").alias("_bucket")
    bucketed_df = materialize(
        with_running_aggregates(values_df, group_cols, ["_value"], rank_aggs).select(
            *values_df.columns, bucket_col
        )
    )

    median_buckets_df = materialize(
        _find_median_buckets(
            _count_prior_values(bucketed_df, partition_counts_df, group_cols),
            group_cols,
        )
    )
    candidates_df = lookup_join(
        bucketed_df.withColumnRenamed(_PART, "_from"),
        median_buckets_df,
        [*group_cols, "_bucket"],
        "inner",
    )
    prior_df = materialize(candidates_df.where(F.col("_from") < F.col(_PART)))
    ranked_df = with_running_aggregates(
        prior_df,
        [*group_cols, _PART],
        ["_value"],
        {"_place": _running_row_count(WindowFrame.THROUGH)},
    )
    return ranked_df.where(
        F.col("_place").between(F.col("_first_place"), F.col("_last_place"))
    )


def _count_prior_values(
    bucketed_df: DataFrame, partition_counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count prior values per partition and bucket (``_earlier``) and per-partition values (``_own``)."""
    bucket_window = Window.partitionBy(*group_cols, "_bucket").orderBy(_PART)
    last_partitions_df = partition_counts_df.groupBy(*group_cols).agg(
        F.max(_PART).alias("_last_part")
    )
    bucket_counts_df = bucketed_df.groupBy(*group_cols, _PART, "_bucket").agg(
        F.count("*").alias("_values")
    )
    # Forward-fill each bucket's running total through the next partition that adds to it.
    running_totals_df = (
        null_safe_join(bucket_counts_df, last_partitions_df, group_cols, "inner")
        .withColumns(
            {
                "_earlier": F.sum("_values").over(bucket_window),
                "_until": F.coalesce(F.lead(_PART).over(bucket_window), "_last_part"),
            }
        )
        .where(F.col("_until") > F.col(_PART))
    )
    target_partition = F.explode(F.sequence(F.col(_PART) + 1, "_until")).alias(_PART)
    counts = running_totals_df.select(
        *group_cols, "_bucket", "_earlier", target_partition
    )
    return null_safe_join(counts, partition_counts_df, [*group_cols, _PART], "inner")


def _find_median_buckets(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the buckets containing each partition's central prior values, with their rank range."""
    partition_window = Window.partitionBy(*group_cols, _PART)
    prior_count, count_below, total_count, trim_count = (
        F.col(c) for c in ("_earlier", "_below", "_total", "_trim")
    )
    rank_offset = F.min(count_below).over(partition_window)
    return (
        counts.withColumns(
            {
                "_below": F.sum(prior_count).over(partition_window.orderBy("_bucket"))
                - prior_count,
                "_total": F.sum(prior_count).over(partition_window),
            }
        )
        .withColumn(
            "_trim",
            F.greatest(F.shiftright(total_count - F.col("_own"), 1) - 1, F.lit(0)),
        )
        .where(
            (count_below + prior_count > trim_count)
            & (count_below < total_count - trim_count)
        )
        .select(
            *group_cols,
            _PART,
            "_bucket",
            (trim_count + 1 - rank_offset).alias("_first_place"),
            (total_count - trim_count - rank_offset).alias("_last_place"),
        )
    )


class _PriorRowsIndexer(BaseIndexer):
    """A pandas window from the start of each row's run up to, but not including, the row."""

    def get_window_bounds(
        self, num_values=0, min_periods=None, center=None, closed=None, step=None
    ) -> tuple[np.ndarray, np.ndarray]:
        index = np.arange(num_values, dtype=np.int64)
        return np.maximum.accumulate(np.where(self.starts_run, index, 0)), index


def _add_prior_medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_runs(batches):
        window = _PriorRowsIndexer(starts_run=table["_starts_run"].to_numpy())
        medians = table["_value"].to_pandas().rolling(window, min_periods=1).median()
        result = table.drop_columns(["_value", "_starts_run", "_is_seed"])
        result = result.append_column("_median", pa.Array.from_pandas(medians))
        yield from result.filter(~table["_is_seed"].to_numpy()).to_batches()


def _whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches so that no run is split, buffering at most one run and one batch at a time."""
    buffer = []
    for batch in batches:
        run_starts = np.flatnonzero(batch["_starts_run"].to_numpy(zero_copy_only=False))
        if run_starts.size:
            yield pa.Table.from_batches([*buffer, batch.slice(0, run_starts[-1])])
            buffer = [batch.slice(run_starts[-1])]
        else:
            buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)
