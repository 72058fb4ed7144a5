"""Near-duplicate document detection with SimHash and deletion-variant signatures.

Each fingerprint is split into ``max_distance // 2 + 1`` segments. Two fingerprints within the
maximum Hamming distance must have a segment that differs by at most one bit, so it matches once
that bit is masked. Each fingerprint is indexed under its 64 deletion variants, the index is
self-joined on the variant, and candidate pairs are verified by Hamming distance (Zhang et al.,
HmSearch, 2013).
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, shiftrightunsigned, xxhash64

from legwork.llm import tiles
from legwork.llm.components import (
    EDGE_SCHEMA,
    label_components,
    build_spanning_edges,
    union_sets,
)
from legwork.llm.documents import document_key, temp_column_name, with_text_metrics
from legwork.llm.texts import TextBatch
from legwork.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 2048

_BITS = 64
_LARGE_GROUP_THRESHOLD = 256
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16


def with_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add each text's 64-bit SimHash as ``fingerprint``, overwriting any column of that name.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words is joined with spaces
    and hashed with XXH64. A fingerprint bit is set if it is set in more than half of the hashes.
    Texts with fewer words form a single shingle. Null or blank texts get a fingerprint of zero.
    """

    def compute_fingerprints(texts: TextBatch) -> dict:
        return {
            "fingerprint": [
                _compute_simhash(text, shingle_words) for text in texts.encoded()
            ]
        }

    return with_text_metrics(documents, compute_fingerprints, "fingerprint long")


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every input row, including duplicates.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the
    smallest ID in the connected component, and is null only if all its IDs are null. Texts without
    words are grouped like any others. Other columns are ignored, and empty input returns no rows.
    """
    grouped = _with_component_ids(documents, shingle_words, max_distance)
    return grouped.select(
        "key.doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest ID in each near-duplicate group, with all its columns.

    Null IDs sort last, and ties are broken by a hash of the text. If several rows have the same ID
    and text, an arbitrary one is kept.
    """
    key_col = temp_column_name()
    canonical_keys = (
        _with_component_ids(documents, shingle_words, max_distance)
        .filter(col("key.doc_id").eqNullSafe(col("component_id")))
        .groupBy("root")
        .agg(F.min("key").alias(key_col))
    )
    deduplicated = documents.withColumn(key_col, document_key()).dropDuplicates(
        [key_col]
    )
    return deduplicated.join(canonical_keys, key_col, "left_semi").drop(key_col)


def link_fingerprints(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``node, other`` edges spanning each connected component of near-duplicates.

    The ``node`` column must hold distinct fingerprints. The self-join on variants runs inside the
    tasks, so hot keys emit only spanning edges rather than every pair. Large groups are split
    first, and any that are still too large are spread across tiles. Neither step loses a match.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be between 0 and {_BITS - 1}")
    variants = _deletion_variants(col("node"), max_distance)
    index = nodes.select(explode(variants).alias("group"), "node")
    hot_keys = tiles.find_large_groups(index, min(_LARGE_GROUP_THRESHOLD, tile_rows))
    subgroups = _split_large_groups(
        index.join(hot_keys, "group", "left_semi"), max_distance
    )
    members = tiles.assign_tiles(subgroups, tile_rows).union(
        index.join(hot_keys, "group", "anti")
    )
    verify_pairs = partial(_verify_candidate_pairs, max_distance=max_distance)
    return tiles.map_tiles(members, verify_pairs, EDGE_SCHEMA)


def _with_component_ids(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprinted = with_fingerprints(documents.select("doc_id", "text"), shingle_words)
    doc_nodes = materialize(
        fingerprinted.select(
            document_key().alias("key"), col("fingerprint").alias("node")
        )
    )
    # Set the partition count explicitly because AQE cannot predict the size of the exploded index.
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    nodes = doc_nodes.groupBy("node").agg(F.min("key.doc_id").alias("first_id"))
    nodes = materialize(nodes.repartition(num_partitions))
    edges = link_fingerprints(nodes, max_distance)
    return doc_nodes.join(label_components(nodes, edges), "node")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
    digests = map(xxhash.xxh64_digest, shingles, itertools.repeat(_HASH_SEED))
    votes = np.zeros(_BITS, np.int64)
    while batch := b"".join(itertools.islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, _BITS)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)


def _deletion_variants(fingerprint: Column, max_distance: int) -> Column:
    """Build one signature per bit: its segment with that bit masked, followed by its position."""
    # Use at least two segments so each signature has room for the bit position.
    num_segments = max(max_distance // 2 + 1, 2)
    boundaries = [
        _BITS * segment // num_segments for segment in range(num_segments + 1)
    ]
    variants = []
    for low, high in itertools.pairwise(boundaries):
        shifted = shiftrightunsigned(fingerprint, low)
        for wildcard_bit in range(low, high):
            mask = (2 ** (high - low) - 1) ^ (1 << (wildcard_bit - low))
            variants.append(shifted.bitwiseAND(mask) * _BITS + wildcard_bit)
    return array(*variants)


def _split_large_groups(index: DataFrame, max_distance: int) -> DataFrame:
    """Split groups by each of ``max_distance + 1`` disjoint bit masks.

    Any near-duplicate pair agrees on at least one mask. A variant has only about 20 bits, so with
    billions of fingerprints every group is large. Splitting shrinks each group by a factor of
    several hundred and keeps the number of comparisons proportional to the corpus size.
    """
    num_masks = max_distance + 1
    # Exclude the sign bit so each mask is a positive long. This can only add candidate pairs.
    masks = [
        sum(1 << bit for bit in range(i, _BITS - 1, num_masks))
        for i in range(num_masks)
    ]
    keys = (
        xxhash64("group", lit(mask), col("node").bitwiseAND(mask)) for mask in masks
    )
    return index.select(explode(array(*keys)).alias("group"), "node")


def _verify_candidate_pairs(
    members: pa.RecordBatch, offsets: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check the Hamming distance of all pairs in each tile and yield edges spanning the matches."""
    fingerprints = members["node"].to_numpy()
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    labels = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)
    row_ids = np.arange(len(bits))
    remaining_in_tile = np.repeat(offsets[1:], np.diff(offsets)) - row_ids - 1
    for step in range(1, remaining_in_tile.max() + 1):
        row_ids = row_ids[remaining_in_tile[row_ids] >= step]
        matches = row_ids[
            np.bitwise_count(bits[row_ids] ^ bits[row_ids + step]) <= max_distance
        ]
        union_sets(labels, node_indices[matches], node_indices[matches + step])
    yield build_spanning_edges(nodes, labels)
