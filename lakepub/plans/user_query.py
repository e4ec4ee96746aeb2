"""Run a user-supplied SQL query on lake data and publish the result to a serving table."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lakepub.errors import InvalidJobError
from lakepub.serving.publishing import PublishJob, PublishResult, commit_and_publish

log = logging.getLogger(__name__)


def run_query(
    spark: SparkSession, query: str, inputs: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a single SQL query, exposing each DataFrame in ``inputs`` as a table named by its key.

    The query is wrapped in a subquery, so commands such as DROP are syntax errors. No temp views
    are left in the session. Raises :class:`InvalidJobError` if Spark cannot plan the query.
    """
    if not inputs or not all(name.isidentifier() for name in inputs):
        raise InvalidJobError(
            f"a query needs inputs with plain names, not {list(inputs)}"
        )
    bindings = {f"input_{index}": df for index, df in enumerate(inputs.values())}
    ctes = ", ".join(
        f"`{name}` AS (TABLE {{{placeholder}}})"
        for name, placeholder in zip(inputs, bindings)
    )
    escaped_query = (
        query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )
    try:
        return spark.sql(f"WITH {ctes} SELECT * FROM (\n{escaped_query}\n)", **bindings)
    except AnalysisException as error:
        raise InvalidJobError(f"the query is not valid: {error}") from error


def publish_query(
    job_name: str,
    inputs: Mapping[str, DataFrame],
    query: str,
    target: PublishJob,
    run_time: datetime | None = None,
) -> PublishResult:
    """Commit a query's result to the target's queue, and publish it under the target's alias.

    An invalid query or a missing key column is reported before anything is written.
    """
    if not job_name or not job_name.strip():
        raise InvalidJobError("the job needs a name")
    result = commit_and_publish(
        run_query(target.queue.spark, query, inputs), target, run_time
    )
    log.info(
        "%s: published %s as %s", job_name, result.commit.snapshot_name, target.alias
    )
    return result
