"""Event-driven snapshot publishing, triggered by commit marker notifications."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lakepub.operators.records import RecordSchema
from lakepub.runtime import collect_bounded, run_concurrently
from lakepub.serving.publishing import PublishJob, publish
from lakepub.storage.commits import COMMIT_ORDER, QUEUE_ROOT, commits
from lakepub.storage.queue import Commit

# Schema of the event notification that an object store sends for each object written.
OBJECT_NOTIFICATION = RecordSchema(
    {"object_key": "string", "etag": "string", "last_modified": "timestamp_ntz"}
)


def publish_on_commit(
    announcements: DataFrame,
    publication_for: Callable[[str], PublishJob | None],
    root: str = QUEUE_ROOT,
) -> DataStreamWriter:
    """Build a stream writer that publishes each queue's latest commit in every micro-batch.

    ``publication_for`` maps a queue name to its publish job, or to None to skip the queue. Table
    pointers are the only state: they make a replayed batch or an older commit a no-op.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = batch_df.groupBy("queue_name").agg(F.max(F.struct(*COMMIT_ORDER)))
        candidates = [
            (publication_for(queue), Commit(*latest))
            for queue, latest in collect_bounded(latest_df)
        ]
        to_publish = [(job, commit) for job, commit in candidates if job is not None]
        run_concurrently(batch_df.sparkSession, lambda pair: publish(*pair), to_publish)

    return commits(announcements, root).writeStream.foreachBatch(publish_batch)
