"""Validate object deletion requests, run them through a callback and report the results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepub.functions.addresses import is_safe_key
from lakepub.scratch import materialize
from lakepub.storage.tasks import map_partitions

KEYS_PER_REQUEST = 1000

#: Deletes a batch of keys in one request and returns an error message for each key that failed.
DeleteObjectsFn = Callable[[list[str]], Mapping[str, str]]


def plan_deletion(requests_df: DataFrame, allowed_dir: str) -> DataFrame:
    """Deduplicate the requested keys and flag safe keys under ``allowed_dir`` as ``is_allowed``."""
    key = F.col("object_key")
    is_allowed = is_safe_key(key) & key.startswith(allowed_dir.rstrip("/") + "/")
    keys_df = requests_df.select(key).filter(key.isNotNull()).distinct()
    return keys_df.withColumn("is_allowed", is_allowed)


def delete_objects(
    requests_df: DataFrame, allowed_dir: str, remove: DeleteObjectsFn
) -> DataFrame:
    """Delete the allowed keys in parallel using ``remove`` and report the outcome for every key.

    The library cannot delete bucket objects itself. The bucket owner supplies ``remove``, which is
    called with up to ``KEYS_PER_REQUEST`` keys. It must tolerate keys that are already deleted,
    since tasks can be retried. If it raises, every key in that request is marked as failed.

    Returns ``object_key``, ``error`` and ``outcome``: 'deleted', 'failed', or 'refused' for a key
    that is unsafe or outside ``allowed_dir``. The result is materialized before returning, so
    reading it does not repeat the deletions.
    """
    plan = plan_deletion(requests_df, allowed_dir)
    schema_ddl = "object_key string, outcome string, error string"
    return materialize(
        map_partitions(
            plan, "object_key", partial(_delete_in_batches, remove), schema_ddl
        )
    )


def _delete_in_batches(
    remove: DeleteObjectsFn, plan: Iterator[tuple]
) -> Iterator[tuple]:
    while batch := list(islice(plan, KEYS_PER_REQUEST)):
        yield from (
            (key, "refused", None) for key, is_allowed in batch if not is_allowed
        )
        keys = [key for key, is_allowed in batch if is_allowed]
        try:
            errors = remove(keys) if keys else {}
        except Exception as error:
            errors = dict.fromkeys(keys, repr(error))
        for key in keys:
            yield key, "failed" if key in errors else "deleted", errors.get(key)
