"""Per-host health metrics for a fetch run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepub.fetch.calls import OK
from lakepub.functions.addresses import url_host
from lakepub.operators.lookup import lookup_join
from lakepub.operators.quantiles import count_rows, percentile, rank_values

_OUTCOMES = ("timeouts", "no_connection", "bad_status", "succeeded")


def health_by_host(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute request counts by outcome and the exact p95 latency for each host."""
    outcome = (
        F.when(F.col("timed_out"), "timeouts")
        .when(F.isnull("http_status"), "no_connection")
        .when(F.col("http_status") != OK, "bad_status")
        .otherwise("succeeded")
    )
    response_metadata = responses.select("url", "http_status", "wait_ms", "timed_out")
    request_outcomes = lookup_join(
        requests.select("url"), response_metadata, ["url"]
    ).select(url_host("url").alias("host"), "wait_ms", outcome.alias("outcome"))
    return (
        rank_values(request_outcomes, ["host"], "wait_ms", also_by=["outcome"])
        .groupBy("host")
        .agg(
            count_rows().alias("request_count"),
            *(count_rows(F.col("outcome") == name).alias(name) for name in _OUTCOMES),
            percentile("wait_ms", 95).alias("p95_wait_ms"),
        )
    )
