"""Co-locate the members of each group in tasks of bounded size.

Oversized groups are split into blocks, and each pair of blocks forms a tile. Every pair of members
shares at least one tile, so comparing within tiles does not miss any pairs.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from legwork.operators.joins import broadcast_if_small
from legwork.workspace import materialize

# Receives a batch of complete tiles and the row offsets of the tile boundaries.
TileFunction = Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]]


def find_large_groups(members: DataFrame, max_rows: int) -> DataFrame:
    """Return ``group, count`` for groups over ``max_rows``, with a broadcast hint if few enough."""
    large_groups = materialize(
        members.groupBy("group").count().filter(col("count") > max_rows)
    )
    return broadcast_if_small(large_groups, large_groups.count())


def assign_tiles(members: DataFrame, max_tile_rows: int) -> DataFrame:
    """Map ``group, node`` to ``tile, node``, with at most about ``max_tile_rows`` rows per tile."""
    num_blocks = coalesce(ceil(2 * col("count") / max_tile_rows), lit(1))
    block = pmod(xxhash64("node"), num_blocks)
    partner_block = col("partner")
    tile_id = xxhash64(
        "group", least(block, partner_block), greatest(block, partner_block)
    )
    return (
        members.join(find_large_groups(members, max_tile_rows), "group", "left")
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .filter((num_blocks == 1) | (block != partner_block))
        .select(
            when(num_blocks == 1, col("group")).otherwise(tile_id).alias("tile"), "node"
        )
    )


def map_tiles(members: DataFrame, func: TileFunction, schema: str) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, as most are too small to justify a call each."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            tile_ids = batch["tile"].to_numpy()
            offsets = np.flatnonzero(
                np.concatenate(([True], tile_ids[1:] != tile_ids[:-1]))
            )
            pending = [batch.slice(offsets[-1])]
            if len(offsets) > 1:
                yield from func(batch.slice(0, offsets[-1]), offsets)
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    return (
        members.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )
