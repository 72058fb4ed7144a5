"""Pack documents into training sequences, grouping related documents together.

Each sequence starts with a seed document and is filled with its top-ranked unused BM25 neighbours
(Staniszewski et al., SPLiCe, 2023). The index is sharded so that each task packs a bounded amount
of text. Documents are sharded by the MinHash of their terms, which tends to co-locate similar
documents, and IDF weights are computed over the whole corpus.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    crc32,
    lit,
    rpad,
    struct,
    xxhash64,
)

from legwork.llm import arrays, bm25
from legwork.llm.bpe import ArrayTokenizer
from legwork.llm.documents import explode_copies, spread, sanitized_text
from legwork.llm.texts import TextBatch, iter_text_batches

SEQUENCE_TOKENS = 1024
SHARD_BYTES = 8 * 2**20

_NUM_TOPICS = 2**16
_GOLDEN_RATIO = (1 + 5**0.5) / 2
# Per-row overhead, excluding the text. Bounds the row count in a shard of very short texts.
_ROW_BYTES = 256
_PIECE_SCHEMA = (
    "doc_id long, copy long, start long, length long, doc_tokens long, sequence_id long, "
    "offset long, token_ids binary"
)


class _CorpusStats(NamedTuple):
    """Fixed-size corpus aggregates. ``totals`` holds the document count and the term count."""

    frequencies: np.ndarray
    topic_bytes: np.ndarray
    totals: np.ndarray


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
    max_query_terms: int | None = None,
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split the tokens into pieces packed into sequences.

    Each piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and
    is placed at ``offset`` in sequence ``sequence_id``. ``token_ids`` stores them as little-endian
    32-bit integers. A long document first fills whole sequences on its own. A neighbour that does
    not fit is split and its remainder seeds the next sequence, so only a shard's last sequence can
    be short. Neighbours are ranked using all of the seed's terms, up to ``max_query_terms`` if set.

    Null or empty text produces only the EOS token. Rows with the same id and text are all packed,
    and numbered from 0 in ``copy``. Null ids are preserved, score ties go to the smaller id, other
    columns are ignored, and empty input returns no rows. Partitioning does not affect the result.
    """
    if sequence_tokens < 1:
        raise ValueError("sequence_tokens must be positive")
    tokenizer = ArrayTokenizer(tokenizer_path)
    texts_df = documents.select("doc_id", sanitized_text().alias("text"))
    stats = _compute_corpus_stats(texts_df)
    num_docs, num_terms = stats.totals.tolist()
    avg_doc_length = max(num_terms, 1) / max(num_docs, 1)
    sc = documents.sparkSession.sparkContext
    idf = sc.broadcast(bm25.compute_idf(stats.frequencies, num_docs))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("doc_id", "draw", "copy")]
        )
        texts = shard["text"].combine_chunks()
        token_ids, offsets = tokenizer.encode(TextBatch(texts))
        token_ids = np.insert(token_ids.astype("<u4"), offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        index = bm25.Bm25Index(texts, idf.value, avg_doc_length)
        doc_hashes = shard["draw"].to_numpy()
        pieces = _fill_sequences(
            doc_lengths, doc_hashes, index, sequence_tokens, max_query_terms
        )
        return _build_piece_table(shard, sorted(pieces), token_ids, doc_lengths)

    copies_df = explode_copies(
        texts_df.groupBy("doc_id", "text").agg(count("*").alias("copies"))
    )
    hashed_df = copies_df.withColumn("draw", xxhash64("doc_id", "text"))
    sharded_df = _with_shards(hashed_df, stats.topic_bytes, shard_bytes)
    return sharded_df.groupBy("shard").applyInArrow(pack_shard, _PIECE_SCHEMA)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so that readers can verify each piece's tokens."""
    checksum = crc32("token_ids").alias("ids_crc32")
    layout_cols = "doc_tokens", "sequence_id", "offset"
    return pieces.select(
        "doc_id", "start", "length", checksum, *layout_cols, "copy", "token_ids"
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Combine pieces into training rows: ``sequence_id, piece_lengths`` and padded ``token_ids``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "token_ids")))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(token_ids, 4 * sequence_tokens, lit(pad_id.to_bytes(4, "little")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .withColumns({"piece_lengths": col("pieces.length"), "token_ids": padded_ids})
        .drop("pieces")
    )


def _compute_corpus_stats(texts_df: DataFrame) -> _CorpusStats:
    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = _empty_corpus_stats()
        for batch in batches:
            for text_batch in iter_text_batches(batch["text"]):
                hashes, offsets = bm25.hash_terms(text_batch)
                np.add.at(stats.frequencies, bm25.count_terms(hashes, offsets).terms, 1)
                row_sizes = np.diff(text_batch.offsets) + _ROW_BYTES
                np.add.at(
                    stats.topic_bytes,
                    _assign_minhash_topics(hashes, offsets),
                    row_sizes,
                )
                stats.totals[:] += len(text_batch), len(hashes)
        for field, sums in enumerate(stats):
            indices = np.flatnonzero(sums)
            fields = np.full(len(indices), field)
            yield pa.record_batch(
                {"field": fields, "cell": indices, "amount": sums[indices]}
            )

    partials_df = spread(texts_df.select("text")).mapInArrow(
        aggregate_partition, "field long, cell long, amount long"
    )
    sums_table = partials_df.groupBy("field", "cell").sum("amount").toArrow()
    fields, indices, amounts = (column.to_numpy() for column in sums_table.columns)
    stats = _empty_corpus_stats()
    for field, sums in enumerate(stats):
        sums[indices[fields == field]] = amounts[fields == field]
    return stats


def _empty_corpus_stats() -> _CorpusStats:
    return _CorpusStats(
        *(np.zeros(size, np.int64) for size in (2**bm25.TERM_BITS, _NUM_TOPICS, 2))
    )


def _assign_minhash_topics(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's MinHash bucket (topic). Collision probability grows with term overlap."""
    topics = np.zeros(len(offsets) - 1, np.int64)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    topics[nonempty_rows] = (
        np.minimum.reduceat(hashes, offsets[nonempty_rows]) % _NUM_TOPICS
    )
    return topics


def _with_shards(df: DataFrame, topic_bytes: np.ndarray, shard_bytes: int) -> DataFrame:
    """Range-partition rows by topic into shards of roughly equal size.

    A document's hash (``draw``) sets its position within its topic's range, so a skewed topic spans
    many shards. Additional copies of a document are distributed evenly across all shards.
    """
    total_bytes = max(int(topic_bytes.sum()), 1)
    num_shards = -(-total_bytes // shard_bytes)
    bounds = arrays.offsets_from_lengths(topic_bytes) * (num_shards / total_bytes)

    def assign_shards(
        texts: pa.Array, doc_hashes: pa.Array, copy_indices: pa.Array
    ) -> pa.Array:
        topics = np.concatenate(
            [
                _assign_minhash_topics(*bm25.hash_terms(batch))
                for batch in iter_text_batches(texts)
            ]
        )
        fractions = doc_hashes.to_numpy().view(np.uint64) / 2.0**64
        positions = bounds[topics] + fractions * (bounds[topics + 1] - bounds[topics])
        positions += copy_indices.to_numpy() * _GOLDEN_RATIO % 1 * num_shards
        return pa.array(positions.astype(np.int32) % num_shards)

    shard_id = arrow_udf(assign_shards, "int")("text", "draw", "copy")
    num_partitions = min(
        num_shards, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.withColumn("shard", shard_id).repartitionById(num_partitions, "shard")


def _fill_sequences(
    doc_lengths: np.ndarray,
    doc_hashes: np.ndarray,
    index: bm25.Bm25Index,
    capacity: int,
    max_query_terms: int | None,
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield a shard's pieces as (document, start in document, length, sequence, offset in sequence).

    When a seed has no unused neighbours left, the next document becomes the seed. Copies of a
    document share a hash and rank last among each other's neighbours, because a model would learn
    nothing from consecutive duplicates.
    """
    seq_idx = 0
    for doc_idx, length in enumerate(doc_lengths.tolist()):
        for start in range(0, length - capacity + 1, capacity):
            yield doc_idx, start, capacity, seq_idx, 0
            seq_idx += 1

    remaining = doc_lengths % capacity
    used_penalty = np.where(remaining == 0, np.inf, 0)
    doc_idx = used_penalty.argmin()
    while remaining[doc_idx]:
        scores = index.scores(doc_idx, max_query_terms)
        offset = 0
        while offset < capacity and remaining[doc_idx]:
            length = min(remaining[doc_idx], capacity - offset)
            yield doc_idx, doc_lengths[doc_idx] - remaining[
                doc_idx
            ], length, seq_idx, offset
            offset += length
            remaining[doc_idx] -= length
            if not remaining[doc_idx]:
                used_penalty[doc_idx] = np.inf
                scores[doc_hashes == doc_hashes[doc_idx]] = -1
                doc_idx = (scores - used_penalty).argmax()
                if scores[doc_idx] == 0:
                    scores = np.where(
                        scores < 0, scores, index.scores(doc_idx, max_query_terms)
                    )
        seq_idx += 1


def _build_piece_table(
    shard: pa.Table, pieces: list, token_ids: np.ndarray, doc_lengths: np.ndarray
) -> pa.Table:
    """Build a shard's output table. ``pieces`` must be in the same order as ``token_ids``."""
    doc_idx, start, length, seq_idx, offset = np.array(pieces, np.int64).T
    byte_offsets = (arrays.offsets_from_lengths(length) * token_ids.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(doc_idx).cast(pa.int64()),
            "copy": shard["copy"].take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_lengths[doc_idx],
            "sequence_id": shard["shard"][0].as_py() << 32 | seq_idx,
            "offset": offset,
            "token_ids": pa.Array.from_buffers(pa.binary(), len(pieces), buffers),
        }
    )
