"""Exact median features over entity histories of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepub.functions.numbers import finite_or_null
from lakepub.functions.times import elapsed_hours
from lakepub.operators.quantiles import count_rows, median, rank_values
from lakepub.operators.running_median import with_prior_median


def compute_entity_medians(cohort_df: DataFrame) -> DataFrame:
    """Compute each entity's ``row_count``, median of finite measures and median duration."""
    value_exprs = {
        "median_measure": finite_or_null("measure"),
        "median_hours": elapsed_hours("started_at", "ended_at"),
    }
    unpivoted_df = cohort_df.select(
        "entity_id",
        F.posexplode(F.array(*value_exprs.values())).alias("field", "value"),
    )
    field_medians_df = (
        rank_values(unpivoted_df, ["entity_id", "field"], "value")
        .groupBy("entity_id", "field")
        .agg(count_rows().alias("rows"), median("value").cast("float").alias("median"))
    )
    return field_medians_df.groupBy("entity_id").agg(
        F.max("rows").alias("row_count"),
        *(
            F.max(F.when(F.col("field") == index, F.col("median"))).alias(name)
            for index, name in enumerate(value_exprs)
        ),
    )


def with_prior_median_hours(df: DataFrame) -> DataFrame:
    """Add ``prior_median_hours``, the median duration of the entity's prior records by start time."""
    order = ["started_at", "row_id", "ended_at"]
    hours = elapsed_hours("started_at", "ended_at")
    output_col = "prior_median_hours"
    median_df = with_prior_median(df, ["entity_id"], order, hours, output_col)
    return median_df.withColumn(output_col, F.col(output_col).cast("float"))
