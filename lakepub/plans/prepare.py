"""The prepare job, which computes features from the lake and commits them to a snapshot queue."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import SparkSession

from lakepub.errors import InvalidJobError
from lakepub.plans.features import (
    DEFAULT_SCORE_RULE,
    ScoreRule,
    compute_entity_features,
)
from lakepub.sources.cache import read_cohort
from lakepub.sources.cohort import DEFAULT_COHORT_RULES, CohortRules
from lakepub.sources.lake import arrived_between
from lakepub.storage.queue import Commit, SnapshotQueue

log = logging.getLogger(__name__)


def run_prepare(
    spark: SparkSession,
    job_name: str,
    input_path: str,
    queue: SnapshotQueue | str,
    run_time: datetime,
    *,
    cache_path: str | None = None,
    landed_before: datetime | None = None,
    rules: CohortRules = DEFAULT_COHORT_RULES,
    score: ScoreRule = DEFAULT_SCORE_RULE,
) -> Commit:
    """Compute all features and commit them to ``queue``, a ``SnapshotQueue`` or its path.

    The snapshot is named after ``run_time``. If ``cache_path`` is set, the job reads the cleansed
    cache, populating it if missing. ``landed_before`` sets an arrival-time cutoff on the input,
    which makes the run reproducible. Errors propagate without committing, so readers stay on the
    previous snapshot and the job is safe to retry.
    """
    if not job_name or not job_name.strip():
        raise InvalidJobError("the prepare job needs a name")
    if not isinstance(queue, SnapshotQueue):
        queue = SnapshotQueue(spark, queue)
    log.info("%s: preparing features from %s", job_name, input_path)
    cohort_df = read_cohort(spark, input_path, cache_path, rules)
    if landed_before is not None:
        cohort_df = cohort_df.filter(arrived_between(None, landed_before))
    commit = queue.write(compute_entity_features(cohort_df, score), run_time)
    log.info("%s: committed %s to %s", job_name, commit.snapshot_name, queue.folder)
    return commit
