"""Hand texts to tasks in portions of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lakepub.llm.arrays import lengths_to_offsets
from lakepub.scratch import materialize

SHARD_BYTES = 4 << 20

# What a row weighs besides its text, so that a flood of empty texts is cut up as well.
ROW_BYTES = 64


def column(name: str) -> Column:
    """The column of exactly this name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """A column as valid UTF-8 text, with null read as the empty text."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Just ``doc_id`` and a non-null ``text``, so that no other column can get in the way."""
    doc_id = column(id_column).cast("long")
    return docs.select(doc_id.alias("doc_id"), text_or_empty(text_column).alias("text"))


def shard_count(docs: DataFrame, shard_bytes: int) -> int:
    """How many shards of ``shard_bytes`` the non-null ``text`` fills. Scans that column once."""
    return math.ceil((docs.agg(_total_row_bytes()).first()[0] or 1) / shard_bytes)


def estimate_shards_and_skew(texts: DataFrame, shard_bytes: int) -> tuple[int, bool]:
    """How many shards identified texts fill, and whether the repeats of some id overfill one."""
    by_id = texts.groupBy("doc_id").agg(
        _total_row_bytes().alias("size"), F.count("*").alias("rows")
    )
    total, repeated = by_id.agg(
        F.sum("size"), F.expr("max(size) FILTER (WHERE rows > 1)")
    ).first()
    return math.ceil((total or 1) / shard_bytes), (repeated or 0) > shard_bytes


def salt_texts(texts: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Identified texts with a ``draw`` by which they divide evenly, and the shards that they fill.

    The draw is a hash of the row. Where repeats would overfill a shard, the rows are numbered
    instead, and stored so that a retried task sees the same numbers.
    """
    shards, is_flooded = estimate_shards_and_skew(texts, shard_bytes)
    if is_flooded:
        return (
            materialize(texts.withColumn("draw", F.monotonically_increasing_id())),
            shards,
        )
    return texts.withColumn("draw", F.xxhash64("doc_id", "text")), shards


def _total_row_bytes() -> Column:
    return F.sum(F.octet_length("text") + ROW_BYTES)


def iter_text_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int = SHARD_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows, in order, into batches that pass ``shard_bytes`` by at most one ``text``."""
    held, room = [], shard_bytes
    for batch in batches:
        ends = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )
        first = 0
        while first < batch.num_rows:
            last = min(int(np.searchsorted(ends, ends[first] + room)), batch.num_rows)
            held.append(batch.slice(first, last - first))
            room -= ends[last] - ends[first]
            first = last
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], shard_bytes
    if held:
        yield pa.concat_batches(held)


def annotate(
    rows: DataFrame,
    keep: Sequence[str] | None,
    inputs: Mapping[str, Column],
    compute: Callable[[pa.RecordBatch], Mapping[str, object]],
    added: str,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """The columns ``keep`` (all if None), and the ``added`` ones that ``compute`` gives each shard.

    ``inputs`` are what ``compute`` reads; one is called ``text``. As with ``withColumns``, an added
    column replaces a kept one of its name. Nothing is shuffled.
    """
    new = StructType.fromDDL(added)
    kept = [
        name
        for name in (rows.columns if keep is None else keep)
        if name.lower() not in new.names
    ]
    slots = [f"kept_{position}" for position in range(len(kept))]
    source = rows.select(*map(column, kept), *inputs.values()).toDF(*slots, *inputs)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_text_shards(batches, shard_bytes):
            values = {slot: shard[slot] for slot in slots} | dict(compute(shard))
            yield pa.record_batch({name: values[name] for name in slots + new.names})

    passed = [StructField(slot, source.schema[slot].dataType) for slot in slots]
    return source.mapInArrow(run, StructType(passed + new.fields)).toDF(
        *kept, *new.names
    )
