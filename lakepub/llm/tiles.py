"""Compare candidates in blocks, without materializing a row per pair.

A tile is two bounded lists of ids, ``left`` and ``right``. Each member's data is shuffled once per
tile it belongs to, and the tiles of a hot bucket are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepub.scratch import materialize


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on its grouping key, allowing Spark to split skewed keys.

    Spark would otherwise reuse the aggregate's partitions, which skew join optimization can't
    split. Materializing the aggregate makes it an ordinary join input of known size.
    """
    return df.join(materialize(agg_df), join_key, how)


def compare_tiles(
    tiles: DataFrame,
    items: DataFrame,
    compare: Callable[[pa.StructArray], Mapping[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to the members of each tile and return the resulting rows.

    The columns of ``tiles`` other than ``left`` and ``right`` form the tile key. Each member holds
    that key as the struct ``tile``, the flags ``is_left`` and ``is_right``, and its row from
    ``items``, joined on ``id``.
    """
    tile_key = F.struct(
        *(name for name in tiles.columns if name not in ("left", "right"))
    )
    members = F.transform(
        F.array_union("left", "right"),
        lambda member: F.struct(
            member.alias("id"),
            F.array_contains("left", member).alias("is_left"),
            F.array_contains("right", member).alias("is_right"),
        ),
    )
    joined_df = tiles.select(tile_key.alias("tile"), F.inline(members)).join(
        items, "id"
    )
    grouped_df = (
        joined_df.repartition("tile")
        .groupBy("tile")
        .agg(F.collect_list(F.struct(*joined_df.columns)).alias("members"))
    )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [compare(tile.values) for tile in batch["members"]]
            yield pa.record_batch(
                {
                    name: np.concatenate([x[name] for x in results])
                    for name in results[0]
                }
            )

    return grouped_df.select("members").mapInArrow(process_batches, schema)


def get_side_indices(members: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a tile's left and right members."""
    masks = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("is_left", "is_right")
    )
    return tuple(map(np.flatnonzero, masks))
