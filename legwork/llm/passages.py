"""Detect and remove exact and near-duplicate passages across documents.

1. Compute the compact windows of each text and drop those with a unique signature.
2. Match each remaining window to the earliest window with the same signature. A passage shared by
   a million documents therefore produces a million matches rather than one per document pair.
3. Use interval joins to find ranges where enough matches with one document overlap, then verify
   the words in those ranges against that document.
4. The earliest window of a signature may share only a fragment with later windows, masking their
   common source. Compare potentially masked passages by a hash of all their words, so that no
   exact duplicate is missed.
5. Compare passages that still have no source with the other earlier candidates, excluding exact
   duplicates, until one matches or none remain. This recovers masked near duplicates as well.
   Passages that differ only in words that no probe looks up are represented by the earliest one.
"""

import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_sort,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from legwork.llm import arrays
from legwork.llm.compact_windows import (
    PassageSearchConfig,
    DuplicateSpan,
    CompactWindows,
    build_compact_windows,
    find_overlap_ranges,
    join_intervals,
    verify_duplicates,
)
from legwork.llm.documents import (
    document_key,
    build_skew_safe_lookup,
    spread,
    temp_column_name,
    sanitized_text,
    with_text_metrics,
)
from legwork.llm.near_passages import (
    choose_probes,
    compare_all_alignments,
    hash_contexts,
    coverage_mask,
    count_distinct_shingles,
)
from legwork.llm.parcels import (
    RequestBatch,
    group_offsets,
    scatter_gather,
    split_by_size,
    records,
)
from legwork.llm.texts import TextBatch, iter_text_batches
from legwork.workspace import Materializer, materialize, scratch_tables

_KEY_TYPE = "struct<doc_id: long, hash: long>"
_DUPLICATE_SPAN_TYPE = f"struct<source: {_KEY_TYPE}, start: int, end: int, source_start: int, source_end: int>"
_RANGES_TYPE = "array<array<int>>"
_CANDIDATES_SCHEMA = f"key {_KEY_TYPE}, candidates array<{_DUPLICATE_SPAN_TYPE}>, doubtful {_RANGES_TYPE}, held {_RANGES_TYPE}"
_VERIFIED_SCHEMA = (
    f"key {_KEY_TYPE}, repeats array<{_DUPLICATE_SPAN_TYPE}>, starts array<int>, digests array<long>, "
    f"held {_RANGES_TYPE}, unmatched {_RANGES_TYPE}"
)
_MASKED_DUPLICATES_SCHEMA = f"key {_KEY_TYPE}, source {_KEY_TYPE}, start int, end int, source_start int, source_end int"
_PROBE_TYPE = "struct<shingle: long, repetitive: boolean, holders: long, at: int, first: int, stop: int>"
_PENDING_SCHEMA = (
    f"key {_KEY_TYPE}, repeats array<{_DUPLICATE_SPAN_TYPE}>, probes array<{_PROBE_TYPE}>, words binary, "
    f"unmatched {_RANGES_TYPE}, cut {_RANGES_TYPE}"
)
_POSTING_FIELDS = {
    "shingle": "long",
    "repetitive": "boolean",
    "holders": "long",
    "context": "long",
    "at": "int",
}
_PLANNED_SCHEMA = ", ".join(
    [
        _PENDING_SCHEMA,
        *(f"{name} array<{data_type}>" for name, data_type in _POSTING_FIELDS.items()),
    ]
)
_REMOVAL_SCHEMA = "text string, removed_words long, repeated_words long"
_WORD_HASH_DTYPE = np.dtype("<u4")
# Order-preserving binary encoding of a document key.
_KEY_FORMAT = ">?QQ"
_PACKED_KEY_DTYPE = np.dtype(f"S{struct.calcsize(_KEY_FORMAT)}")
_WINDOW_DTYPE = np.dtype(
    [
        ("topic", "i8"),
        ("key", _PACKED_KEY_DTYPE),
        ("first", "i4"),
        ("stop", "i4"),
        ("shared", "?"),
    ]
)
_MATCH_DTYPE = np.dtype(
    [
        *_WINDOW_DTYPE.descr[:-1],
        ("source", _PACKED_KEY_DTYPE),
        ("source_first", "i4"),
        ("source_stop", "i4"),
    ]
)
_SHINGLE_COUNT_DTYPE = np.dtype(
    [
        ("topic", "i8"),
        ("key", _PACKED_KEY_DTYPE),
        ("wanted", "?"),
        ("min_size", "i4"),
        ("holders", "i4", 2),
    ]
)
_SHINGLE_STATS_DTYPE = np.dtype(
    [
        ("topic", "i8"),
        ("earliest", _PACKED_KEY_DTYPE),
        ("latest", _PACKED_KEY_DTYPE),
        ("min_size", "i4"),
        ("holders", "i8", 2),
    ]
)
_TEXT_BYTES_PER_BATCH = 4 * 2**20
_WORDS_PER_BATCH = 2**18
# Initial size, growth factor and maximum size of the rounds that scan a shingle's postings.
_FIRST_LOT = 4
_LOT_GROWTH = 16
_LARGEST_LOT = 4096


def find_duplicate_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per word span that duplicates a span of an earlier document.

    Words ``[start, end)`` of ``doc_id`` duplicate words ``[source_start, source_end)`` of
    ``source_doc_id``. A document's spans may overlap. See ``remove_duplicate_passages`` for edge
    cases.
    """
    id_columns = col("key.doc_id"), col("source.doc_id").alias("source_doc_id")
    return _find_duplicate_spans(documents, search).select(
        *id_columns, *DuplicateSpan._fields
    )


def remove_duplicate_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove passages that occur in an earlier document from ``text``, keeping every row.

    Adds these columns:

    - ``removed_words``: the number of words removed.
    - ``repeated_words``: the number of duplicated words, including retained first occurrences.
    - ``source_doc_ids``: the earlier documents that contain the removed passages.

    Documents are ordered by id (nulls first), then by a hash of the text. Rows with the same id
    and text count as one document and get the same result. Duplicates within a document are kept.
    Texts that are null or shorter than a passage are unchanged, empty input returns no rows, and
    existing columns with the output names are overwritten.
    """
    duplicates = _find_duplicate_spans(documents, search)
    span_sides = array(
        F.struct("key", "start", "end", lit(True).alias("cut"), "source.doc_id"),
        F.struct(
            col("source").alias("key"),
            col("source_start").alias("start"),
            col("source_end").alias("end"),
            lit(False).alias("cut"),
            lit(None).cast("long").alias("doc_id"),
        ),
    )
    key_col = temp_column_name()
    spans_col = temp_column_name()
    result_col = temp_column_name()
    # Keep one range per start so that even a heavily copied document has no more ranges than words.
    longest_spans = (
        duplicates.select(inline(span_sides))
        .groupBy(col("key").alias(key_col), "start", "cut", "doc_id")
        .agg(F.max("end").alias("end"))
    )
    span = F.struct("start", "end", "cut", "doc_id")
    span_lookup = build_skew_safe_lookup(
        longest_spans, key_col, collect_list(span).alias(spans_col)
    )
    remove_udf = arrow_udf(_remove_passages_batch, _REMOVAL_SCHEMA).asNondeterministic()
    source_ids = array_sort(array_distinct(array_compact(col(spans_col)["doc_id"])))
    columns = {
        "text": coalesce(col(result_col)["text"], "text"),
        "removed_words": col(result_col)["removed_words"],
        "repeated_words": col(result_col)["repeated_words"],
        "source_doc_ids": coalesce(source_ids, array().cast("array<long>")),
    }
    return (
        documents.withColumn(key_col, document_key())
        .join(span_lookup, key_col, "left")
        .withColumn(
            result_col,
            remove_udf(when(col(spans_col).isNotNull(), sanitized_text()), spans_col),
        )
        .withColumns(columns)
        .drop(key_col, spans_col, result_col)
    )


def _find_duplicate_spans(
    documents: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    texts = spread(
        documents.select(document_key().alias("key"), sanitized_text().alias("text"))
    )
    with scratch_tables(documents.sparkSession, "passages") as store:
        candidates = store(_find_candidates(texts, search))
        word_hashes = store(_hash_candidate_words(texts, candidates))
        verified = store(_verify_candidates(candidates, word_hashes, search))
        masked_duplicates = store(_find_masked_duplicates(verified, search))
        duplicates = verified.select("key", inline("repeats")).unionByName(
            masked_duplicates
        )
        for near_duplicates in _find_near_duplicate_spans(
            store(_select_unresolved(verified, masked_duplicates, word_hashes)),
            search,
            store,
        ):
            duplicates = duplicates.unionByName(near_duplicates)
        return materialize(duplicates)


def _find_candidates(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return each document's candidate spans and two sets of passage start positions.

    ``doubtful`` lists potentially masked duplicates, and ``held`` lists their potential sources.
    """
    # Sort so that a retried task builds the same batches regardless of input row order.
    sorted_texts = texts.sortWithinPartitions("key.hash", "key.doc_id")
    scatter = partial(_emit_window_requests, search=search)
    gather = partial(_join_matches, search=search)
    candidates = scatter_gather(
        sorted_texts,
        scatter,
        _match_earliest_windows,
        gather,
        (_WINDOW_DTYPE, _MATCH_DTYPE),
        _CANDIDATES_SCHEMA,
    )
    return candidates.dropDuplicates(["key"])


def _emit_window_requests(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> Iterator[RequestBatch]:
    keys, unique_rows = np.unique(_pack_keys(batch["key"]), return_index=True)
    processed = 0
    for chunk in iter_text_batches(
        batch["text"].take(unique_rows), _TEXT_BYTES_PER_BATCH
    ):
        parts, chunk_start = [], processed
        for texts in iter_text_batches(chunk.array):
            windows = build_compact_windows(*search.shingles(texts), search)
            parts.append(
                windows._replace(text=windows.text + (processed - chunk_start))
            )
            processed += len(texts)
        yield _build_window_request(
            keys[chunk_start:processed],
            CompactWindows(*map(np.concatenate, zip(*parts))),
        )


def _build_window_request(
    keys: np.ndarray, compact_windows: CompactWindows
) -> RequestBatch:
    """Request a match for only the first window of each signature. ``keys`` must be sorted."""
    rows, signatures, first, stop = compact_windows
    order = signatures.argsort()
    offsets = group_offsets(signatures[order])
    counts = np.diff(offsets)
    positions = (rows.astype(np.int64) << 32 | first)[order]
    is_first = positions == np.repeat(
        np.minimum.reduceat(positions, offsets[:-1]), counts
    )
    windows = records(_WINDOW_DTYPE, signatures, keys.take(rows), first, stop, False)
    first_windows = windows.take(order[is_first])
    first_windows["shared"] = np.repeat(counts > 1, counts)[is_first]
    return RequestBatch(keys, first_windows, windows.take(order[~is_first]).tobytes())


def _match_earliest_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Match each window with a non-unique signature to the earliest window with that signature."""
    counts = np.diff(group_offsets(windows["topic"]))
    shared = np.flatnonzero(np.repeat(counts > 1, counts) | windows["shared"])
    shared = shared[np.lexsort((windows["key"][shared], windows["topic"][shared]))]
    windows = windows.take(shared)
    offsets = group_offsets(windows["topic"])
    earliest = windows.take(np.repeat(offsets[:-1], np.diff(offsets)))
    locations = (
        side[name] for side in (windows, earliest) for name in ("key", "first", "stop")
    )
    return shared, records(_MATCH_DTYPE, windows["topic"], *locations)


def _masking_threshold(search: PassageSearchConfig) -> int:
    """Return how many previously seen signatures a passage needs to have or be a masked source."""
    return min(search.min_matches, search.hashes - search.min_matches + 1)


def _expand_matches(kept: bytes, leaders: np.ndarray) -> tuple[np.ndarray, ...]:
    """Propagate the matches in ``leaders`` to the windows in ``kept`` with the same signature.

    Return the distinct keys, each window's document and source indices into those keys, and the
    bounds of both windows.
    """
    other_windows = np.frombuffer(kept, _WINDOW_DTYPE)
    signatures, doc_keys, first, stop = (
        np.append(leaders[name], other_windows[name])
        for name in ("topic", "key", "first", "stop")
    )
    matches = leaders.take(leaders["topic"].searchsorted(signatures))
    bounds = np.stack((first, stop, matches["source_first"], matches["source_stop"]))
    keys, key_indices = np.unique(
        np.append(doc_keys, matches["source"]), return_inverse=True
    )
    return keys, *key_indices.reshape(2, -1), bounds


def _join_matches(
    kept: bytes, leaders: np.ndarray, search: PassageSearchConfig
) -> Iterator[dict]:
    keys, doc_idx, source_idx, bounds = _expand_matches(kept, leaders)
    has_earlier = (doc_idx != source_idx) | (bounds[0] != bounds[2])
    maybe_masked = _overlap_ranges_by_group(
        doc_idx[has_earlier], bounds[:2, has_earlier], _masking_threshold(search)
    )
    potential_sources = _overlap_ranges_by_group(
        doc_idx, bounds[:2], search.min_matches
    )

    cross_doc = np.flatnonzero(doc_idx != source_idx)
    cross_doc = cross_doc[np.lexsort((source_idx[cross_doc], doc_idx[cross_doc]))]
    offsets = group_offsets(doc_idx[cross_doc] * len(keys) + source_idx[cross_doc])
    candidates = defaultdict(list)
    for pair in _overlap_ranges_by_group(
        arrays.row_indices(offsets), bounds[:2, cross_doc], search.min_matches
    ):
        pair_rows = cross_doc[offsets[pair] : offsets[pair + 1]]
        source_key = _unpack_key(keys[source_idx[pair_rows[0]]])
        spans = join_intervals(bounds[:, pair_rows], search)
        candidates[doc_idx[pair_rows[0]]] += [(source_key, *span) for span in spans]
    for key_idx in sorted({*potential_sources, *maybe_masked}):
        ranges = {"doubtful": maybe_masked[key_idx], "held": potential_sources[key_idx]}
        yield {
            "key": _unpack_key(keys[key_idx]),
            "candidates": candidates[key_idx],
            **ranges,
        }


def _overlap_ranges_by_group(
    groups: np.ndarray, bounds: np.ndarray, min_overlap: int
) -> dict[int, list]:
    """Apply ``find_overlap_ranges`` to each group of windows, omitting groups with no ranges."""
    ranges = defaultdict(list)
    for first, stop in find_overlap_ranges(
        *(groups.astype(np.int64) << 32 | bounds), min_overlap
    ):
        ranges[first >> 32].append((first % 2**32, stop % 2**32))
    return ranges


def _hash_candidate_words(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Hash each word of the documents to verify into four bytes, so that a span is a substring."""
    referenced_key = explode(array_append("candidates.source", col("key"))).alias("key")
    candidate_keys = candidates.select(referenced_key).distinct()

    def hash_words(text_batch: TextBatch) -> dict:
        words = text_batch.tokens()
        hashes = text_batch.hashes(words, fold_case=True).astype(_WORD_HASH_DTYPE)
        return {
            "words": [part.tobytes() for part in np.split(hashes, words.offsets[1:-1])]
        }

    candidate_texts = texts.join(candidate_keys, "key", "left_semi").dropDuplicates(
        ["key"]
    )
    return with_text_metrics(candidate_texts, hash_words, "words binary").drop("text")


def _verify_candidates(
    candidates: DataFrame, word_hashes: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return each document's verified duplicate spans.

    Also return a digest of each potentially masked passage that is not a known exact duplicate.
    """
    source_spans = _attach_source_words(
        candidates.select("key", inline("candidates")), word_hashes
    )
    docs = candidates.drop("candidates").join(source_spans, "key", "left")
    return _map_batches_to_rows(
        docs.join(word_hashes, "key"),
        partial(_verify_batch, search=search),
        _VERIFIED_SCHEMA,
    )


def _attach_source_words(spans: DataFrame, word_hashes: DataFrame) -> DataFrame:
    """Join each span to the word hashes of its source and collect the spans by document."""
    start, end = (
        col(name) * _WORD_HASH_DTYPE.itemsize for name in ("source_start", "source_end")
    )
    source_words = substring("words", start + 1, end - start).alias("words")
    source_spans = (
        spans.join(word_hashes.withColumnRenamed("key", "source"), "source")
        .groupBy("key")
        .agg(
            collect_list(
                F.struct("source", *DuplicateSpan._fields, source_words)
            ).alias("quotes")
        )
    )
    # Force a sort-merge join: Spark estimates the size from the candidates and might broadcast it.
    return source_spans.hint("merge")


def _verify_batch(batch: pa.RecordBatch, search: PassageSearchConfig) -> Iterator[dict]:
    for doc in batch.to_pylist():
        shingles = _hash_shingles(doc["words"], search)
        maybe_masked = _ranges_to_mask(doc["doubtful"], len(shingles))
        duplicates = []
        is_matched, is_exact = np.zeros((2, len(shingles)), bool)
        for candidate in doc["quotes"] or ():
            start = candidate["start"]
            source_start = candidate["source_start"]
            span_shingles = shingles[
                start : candidate["end"] - search.shingle_words + 1
            ]
            spans, match_mask, exact_mask = verify_duplicates(
                span_shingles, _hash_shingles(candidate["words"], search), search
            )
            is_matched[start : start + len(match_mask)] |= match_mask
            is_exact[start : start + len(exact_mask)] |= exact_mask
            offsets = start, start, source_start, source_start
            duplicates += [
                (candidate["source"], *np.add(span, offsets).tolist()) for span in spans
            ]
        starts = np.flatnonzero(maybe_masked & ~is_exact)
        digests = (
            arrays.window_hashes(shingles, search.width)[starts]
            if len(starts)
            else shingles[:0]
        )
        yield {
            "key": doc["key"],
            "repeats": duplicates,
            "starts": starts.astype(np.int32),
            "digests": digests.view(np.int64),
            "held": _mask_to_ranges(
                _ranges_to_mask(doc["held"], len(shingles)) & ~is_exact
            ),
            "unmatched": _mask_to_ranges(maybe_masked & ~is_matched),
        }


def _find_masked_duplicates(
    verified: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Match potentially masked passages by digest and merge consecutive matches."""
    passages = verified.where(F.size("starts") > 0).select("key", "starts", "digests")
    gather = partial(_merge_exact_duplicates, search=search)
    return scatter_gather(
        passages,
        _emit_digest_requests,
        _match_earliest_windows,
        gather,
        (_WINDOW_DTYPE, _MATCH_DTYPE),
        _MASKED_DUPLICATES_SCHEMA,
    )


def _emit_digest_requests(batch: pa.RecordBatch) -> Iterator[RequestBatch]:
    for low, high in split_by_size(
        batch["starts"].value_lengths().to_numpy(), _WORDS_PER_BATCH
    ):
        keys, order = np.unique(_pack_keys(batch["key"][low:high]), return_index=True)
        chunk = batch.take(low + order)
        rows = np.repeat(
            np.arange(len(keys)), chunk["starts"].value_lengths().to_numpy()
        )
        starts, digests = (
            chunk[name].flatten().to_numpy() for name in ("starts", "digests")
        )
        yield _build_window_request(
            keys, CompactWindows(rows, digests, starts, starts + 1)
        )


def _merge_exact_duplicates(
    kept: bytes, leaders: np.ndarray, search: PassageSearchConfig
) -> Iterator[dict]:
    keys, doc_idx, source_idx, (start, _, source_start, _) = _expand_matches(
        kept, leaders
    )
    matches = np.stack((start, source_start - start, source_idx, doc_idx))[
        :, doc_idx != source_idx
    ]
    start, shift, source_idx, doc_idx = matches = matches[:, np.lexsort(matches)]
    is_boundary = np.ones(len(start) + 1, bool)
    is_boundary[1:-1] = (np.diff(start) != 1) | np.diff(matches[1:]).any(axis=0)
    for low, high in pairwise(np.flatnonzero(is_boundary)):
        bounds = np.array([start[low], start[high - 1] + search.min_words])
        span = DuplicateSpan(*bounds.tolist(), *(bounds + shift[low]).tolist())
        key = _unpack_key(keys[doc_idx[low]])
        source_key = _unpack_key(keys[source_idx[low]])
        yield {"key": key, "source": source_key, **span._asdict()}


def _select_unresolved(
    verified: DataFrame, masked_duplicates: DataFrame, word_hashes: DataFrame
) -> DataFrame:
    """Select the documents that contain potential source passages.

    ``cut`` holds the word ranges of verified duplicates, and ``copied`` those of masked duplicates.
    """
    masked_ranges = masked_duplicates.groupBy("key").agg(
        collect_list(array("start", "end")).alias("copied")
    )
    removed_ranges = transform(
        "repeats", lambda span: array(span["start"], span["end"])
    )
    return (
        verified.where(F.size("held") > 0)
        .select("key", "held", "unmatched", removed_ranges.alias("cut"))
        .join(masked_ranges, "key", "left")
        .join(word_hashes, "key")
    )


def _find_near_duplicate_spans(
    unresolved: DataFrame, search: PassageSearchConfig, store: Materializer
) -> Iterator[DataFrame]:
    """Yield the near duplicates among unmatched passages, one DataFrame per round of postings.

    A passage needs only one source, so most members of a large cluster resolve in the first round.
    The rest continue until they match or all postings have been scanned.
    """
    scatter = partial(_emit_shingle_counts, search=search)
    gather = partial(_plan_probes, search=search)
    planned = store(
        scatter_gather(
            unresolved,
            scatter,
            _aggregate_shingle_stats,
            gather,
            (_SHINGLE_COUNT_DTYPE, _SHINGLE_STATS_DTYPE),
            _PLANNED_SCHEMA,
        )
    )
    pending = planned.drop(*_POSTING_FIELDS).where(F.size("probes") > 0)
    if pending.isEmpty():
        return
    postings = store(_deduplicate_postings(planned, search))
    source_keys = postings.select(col("source").alias("key")).distinct()
    word_hashes = store(
        unresolved.select("key", "words").join(source_keys, "key", "left_semi")
    )
    max_postings = (
        postings.groupBy("shingle", "repetitive").count().agg(F.max("count")).first()[0]
        or 0
    )

    scan_limit = max(max_postings, _LARGEST_LOT)
    scan_position = (
        pmod(xxhash64("source"), 2**32) / 2**32 * least("holders", lit(scan_limit))
    )
    scanned, round_size = 0, _FIRST_LOT
    while (
        scanned < scan_limit
        and not (pending := pending.where(F.size("probes") > 0)).isEmpty()
    ):
        tiles = _build_comparison_tiles(
            pending,
            postings.where(
                (scan_position >= scanned) & (scan_position < scanned + round_size)
            ),
            search,
        )
        with_sources = pending.join(
            _attach_source_words(tiles, word_hashes), "key", "left"
        )
        scanned = scanned + round_size
        round_size = min(round_size * _LOT_GROWTH, _LARGEST_LOT)
        pending = store(
            _map_batches_to_rows(
                with_sources,
                partial(_compare_tiles, met=scanned, search=search),
                _PENDING_SCHEMA,
            )
        )
        yield pending.select("key", inline("repeats"))


def _emit_shingle_counts(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> Iterator[RequestBatch]:
    """Count each shingle's non-repetitive and repetitive occurrences per chunk of documents.

    Counts are emitted under the key of the earliest document containing the shingle. If later
    documents query the shingle, a zero-count record carries the key of the latest one.
    """
    lengths = pc.binary_length(batch["words"]).to_numpy() // _WORD_HASH_DTYPE.itemsize
    for low, high in split_by_size(lengths, _WORDS_PER_BATCH):
        keys, order = np.unique(_pack_keys(batch["key"][low:high]), return_index=True)
        docs = batch.take(low + order)
        shingles, sizes, is_queried = zip(
            *(_build_postings(doc, search) for doc in docs.to_pylist())
        )
        state_buffer = pa.BufferOutputStream()
        docs = docs.append_column("sizes", pa.array(sizes, pa.list_(pa.int32())))
        with pa.ipc.new_stream(state_buffer, docs.schema) as writer:
            writer.write_batch(docs)

        rows = np.repeat(np.arange(len(keys)), list(map(len, shingles)))
        shingles, sizes, is_queried = map(np.concatenate, (shingles, sizes, is_queried))
        posting_idx = np.flatnonzero(sizes)
        posting_idx = posting_idx[shingles[posting_idx].argsort()]
        rows = rows[posting_idx]
        shingles = shingles[posting_idx].view(np.int64)
        sizes = sizes[posting_idx]
        offsets = group_offsets(shingles)
        group_starts = offsets[:-1]
        earliest = np.minimum.reduceat(rows, group_starts)
        latest = np.maximum.reduceat(
            np.where(is_queried[posting_idx], rows, -1), group_starts
        )
        repetitive_counts = arrays.row_sums(sizes < search.width, offsets)
        posting_counts = np.stack(
            (np.diff(offsets) - repetitive_counts, repetitive_counts), axis=1
        )
        stats = np.minimum.reduceat(sizes, group_starts), posting_counts
        unique_shingles = shingles[group_starts]
        queried_later = latest > earliest
        count_records = records(
            _SHINGLE_COUNT_DTYPE,
            unique_shingles,
            keys[earliest],
            latest == earliest,
            *stats,
        )
        query_records = records(
            _SHINGLE_COUNT_DTYPE,
            unique_shingles[queried_later],
            keys[latest[queried_later]],
            True,
            search.width,
            0,
        )
        yield RequestBatch(
            keys,
            np.append(count_records, query_records),
            state_buffer.getvalue().to_pybytes(),
        )


def _build_postings(
    doc: dict, search: PassageSearchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a document's shingles, their sizes, and a mask of those its unmatched passages query.

    The size is the minimum number of distinct shingles in a potential source passage containing
    the shingle. It is 0 if the shingle is neither queried nor in any of the deduplicated potential
    source passages.
    """
    shingles = _hash_shingles(doc["words"], search)
    width = search.width
    source_starts, unmatched_starts = _unresolved_starts(doc, len(shingles), search)
    min_sizes = np.full(len(shingles), width, np.int32)
    is_queried = coverage_mask(unmatched_starts, width, len(shingles))
    if len(source_starts) and not np.diff(np.sort(shingles)).all():
        source_starts = source_starts[
            np.unique(
                arrays.window_hashes(shingles, width)[source_starts], return_index=True
            )[1]
        ]
        sizes = count_distinct_shingles(shingles, width)[source_starts].astype(np.int32)
        starts = source_starts[sizes < width]
        sizes = sizes[sizes < width]
        for offset in range(width if len(starts) else 0):
            np.minimum.at(min_sizes, starts + offset, sizes)
    return (
        shingles,
        min_sizes * (is_queried | coverage_mask(source_starts, width, len(shingles))),
        is_queried,
    )


def _aggregate_shingle_stats(holdings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate the partial counts of shingles queried by one document and found in an earlier one."""
    counts = np.diff(group_offsets(holdings["topic"]))
    shared = np.flatnonzero(np.repeat(counts > 1, counts))
    holdings = holdings.take(shared)
    offsets = group_offsets(holdings["topic"])
    group_starts = offsets[:-1]
    group_ids = arrays.row_indices(offsets)
    keys, key_ranks = np.unique(holdings["key"], return_inverse=True)
    earliest = np.minimum.reduceat(key_ranks, group_starts)
    latest = np.maximum.reduceat(key_ranks * holdings["wanted"], group_starts)
    min_sizes = np.minimum.reduceat(holdings["min_size"], group_starts)
    counts = min_sizes, arrays.row_sums(holdings["holders"], offsets)
    stats = records(
        _SHINGLE_STATS_DTYPE,
        holdings["topic"][group_starts],
        keys[earliest],
        keys[latest],
        *counts,
    )
    queried_later = (latest > earliest)[group_ids]
    return shared[queried_later], stats.take(group_ids[queried_later])


def _unresolved_starts(
    doc: dict, size: int, search: PassageSearchConfig
) -> list[np.ndarray]:
    """Return the starts of potential sources and unmatched passages, excluding exact duplicates."""
    exact_ranges = [
        (start, end - search.min_words + 1) for start, end in doc["copied"] or ()
    ]
    not_exact = ~_ranges_to_mask(exact_ranges, size)
    return [
        np.flatnonzero(_ranges_to_mask(doc[name], size) & not_exact)
        for name in ("held", "unmatched")
    ]


def _plan_probes(
    kept: bytes, census: np.ndarray, search: PassageSearchConfig
) -> Iterator[dict]:
    """Yield each document's probes for earlier sources and its postings for later documents.

    ``kept`` is the serialized document batch, and ``census`` holds the aggregated shingle stats.
    """
    batch = pa.ipc.open_stream(kept).read_next_batch()
    stats_shingles = census["topic"].copy()
    keys = _pack_keys(batch["key"])
    docs = batch.drop_columns("sizes").to_pylist()
    for key, doc, sizes in zip(keys, docs, batch["sizes"]):
        shingles = _hash_shingles(doc["words"], search)
        sizes = sizes.values.to_numpy()
        positions = np.flatnonzero(sizes)
        stats_idx = stats_shingles.searchsorted(shingles[positions].view(np.int64))
        has_stats = stats_shingles.take(stats_idx, mode="clip") == shingles[
            positions
        ].view(np.int64)
        positions = positions[has_stats]
        stats = census.take(stats_idx[has_stats])
        _, starts = _unresolved_starts(doc, len(shingles), search)
        removed_ranges = doc["cut"] + (doc["copied"] or [])
        row = {"repeats": [], "probes": []}

        seen_earlier = (stats["earliest"] < key) & coverage_mask(
            starts, search.width, len(shingles)
        )[positions]
        if seen_earlier.any() and (
            probes := _build_probes(
                shingles,
                starts,
                positions[seen_earlier],
                stats[seen_earlier],
                removed_ranges,
                search,
            )
        ):
            unmatched = _mask_to_ranges(coverage_mask(starts, 1, len(shingles)))
            row |= {
                "probes": probes,
                "words": doc["words"],
                "unmatched": unmatched,
                "cut": removed_ranges,
            }
        if (queried_later := stats["latest"] > key).any():
            posting_idx = positions[queried_later]
            is_repetitive = sizes[posting_idx] < search.width
            row |= {
                "shingle": shingles[posting_idx].view(np.int64),
                "repetitive": is_repetitive,
                "holders": stats["holders"][
                    queried_later, is_repetitive.astype(np.intp)
                ],
                "context": hash_contexts(shingles, positions, search)[posting_idx].view(
                    np.int64
                ),
                "at": posting_idx.astype(np.int32),
            }
        if row["probes"] or queried_later.any():
            yield row | {"key": doc["key"]}


def _build_probes(
    shingles: np.ndarray,
    starts: np.ndarray,
    positions: np.ndarray,
    census: np.ndarray,
    removed_ranges: list,
    search: PassageSearchConfig,
) -> list[tuple]:
    """Build probes for the passages at ``starts``. ``census`` holds the stats for ``positions``."""
    plain_counts, repetitive_counts, min_sizes = stats = np.zeros(
        (3, len(shingles)), np.int64
    )
    stats[:, positions] = *census["holders"].T, census["min_size"]
    is_removed = _ranges_to_mask(
        removed_ranges, len(shingles) + search.shingle_words - 1
    )
    probes = choose_probes(
        shingles,
        starts,
        plain_counts + repetitive_counts,
        min_sizes,
        is_removed,
        search,
    )
    return [
        (
            int(shingles[pos].view(np.int64)),
            is_repetitive,
            *map(int, (counts[pos], pos, first, stop)),
        )
        for pos, first, stop, max_size in probes
        for is_repetitive, counts in ((False, plain_counts), (True, repetitive_counts))
        if counts[pos] and (is_repetitive or max_size == search.width)
    ]


def _deduplicate_postings(planned: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return the postings of probed shingles, keeping the earliest occurrence of each context."""
    join_keys = ["shingle", "repetitive"]
    probed = planned.select(inline("probes")).select(*join_keys).distinct()
    return (
        planned.select("key", inline(arrays_zip(*_POSTING_FIELDS)))
        .join(probed, join_keys, "left_semi")
        .groupBy(*join_keys, "holders", "context")
        .agg(F.min(F.struct(col("key").alias("source"), "at")).alias("earliest"))
        .select(*join_keys, "holders", "earliest.*")
        .groupBy(
            *join_keys,
            "holders",
            "source",
            floor(col("at") / search.width).alias("block"),
        )
        .agg(F.min("at").alias("source_low"), F.max("at").alias("source_high"))
    )


def _build_comparison_tiles(
    pending: DataFrame, postings: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Pair the spans around each probe and its earlier postings, each at most a few passages long."""
    padding = 2 * search.min_words
    return (
        pending.select("key", inline("probes"))
        .groupBy(
            "key", "shingle", "repetitive", floor(col("at") / search.width).alias("own")
        )
        .agg(F.min("at").alias("low"), F.max("at").alias("high"))
        .join(postings, ["shingle", "repetitive"])
        .where("source < key")
        .groupBy("key", "source", "own", "block")
        .agg(
            greatest(F.min("low") - padding, lit(0)).alias("start"),
            (F.max("high") + padding).alias("end"),
            greatest(F.min("source_low") - padding, lit(0)).alias("source_start"),
            (F.max("source_high") + padding).alias("source_end"),
        )
    )


def _compare_tiles(
    batch: pa.RecordBatch, met: int, search: PassageSearchConfig
) -> Iterator[dict]:
    """Compare the tiles, earliest source first, and keep the probes needed for the next round.

    A probe is kept if it still covers unmatched passages and has more postings than ``met``, the
    number scanned so far.
    """

    def sort_key(tile: dict) -> tuple:
        doc_id, text_hash = tile["source"].values()
        return (
            doc_id is not None,
            doc_id,
            text_hash,
            *(tile[name] for name in DuplicateSpan._fields),
        )

    for row in range(len(batch)):
        (doc,) = batch.slice(row, 1).to_pylist()
        shingles = _hash_shingles(doc["words"], search)
        duplicates = []
        is_unmatched = _ranges_to_mask(doc["unmatched"], len(shingles))
        is_removed = _ranges_to_mask(
            doc["cut"], len(shingles) + search.shingle_words - 1
        )
        for tile in sorted(doc.pop("quotes") or (), key=sort_key):
            start = tile["start"]
            source_start = tile["source_start"]
            if not is_unmatched[start : tile["end"] - search.min_words + 1].any():
                continue
            span_shingles = shingles[start : tile["end"] - search.shingle_words + 1]
            for relative_span, matched_starts in compare_all_alignments(
                span_shingles, _hash_shingles(tile["words"], search), search
            ):
                span = DuplicateSpan(
                    *np.add(
                        relative_span, (start, start, source_start, source_start)
                    ).tolist()
                )
                is_unmatched[start + matched_starts] = False
                if not is_removed[span.start : span.end].all():
                    is_removed[span.start : span.end] = True
                    duplicates.append((tile["source"], *span))
        probes = [
            probe
            for probe in doc["probes"]
            if probe["holders"] > met
            and is_unmatched[probe["first"] : probe["stop"]].any()
        ]
        ranges = {
            "unmatched": _mask_to_ranges(is_unmatched),
            "cut": _mask_to_ranges(is_removed),
        }
        yield doc | ranges | {"repeats": duplicates, "probes": probes}


def _pack_keys(keys: pa.Array) -> np.ndarray:
    pairs = (key.values() for key in keys.to_pylist())
    fields = (
        (doc_id is not None, (doc_id or 0) + 2**63, text_hash + 2**63)
        for doc_id, text_hash in pairs
    )
    return np.array(
        [struct.pack(_KEY_FORMAT, *values) for values in fields], _PACKED_KEY_DTYPE
    )


def _unpack_key(key: bytes) -> dict:
    has_id, doc_id, text_hash = struct.unpack(
        _KEY_FORMAT, key.ljust(_PACKED_KEY_DTYPE.itemsize, b"\0")
    )
    return {"doc_id": doc_id - 2**63 if has_id else None, "hash": text_hash - 2**63}


def _hash_shingles(word_hashes: bytes, search: PassageSearchConfig) -> np.ndarray:
    hashes = np.frombuffer(word_hashes, _WORD_HASH_DTYPE).astype(np.uint64)
    return arrays.window_hashes(hashes, search.shingle_words)


def _ranges_to_mask(ranges: Iterable[tuple[int, int]], size: int) -> np.ndarray:
    mask = np.zeros(size, bool)
    for first, stop in ranges:
        mask[first:stop] = True
    return mask


def _mask_to_ranges(mask: np.ndarray) -> list[list[int]]:
    return np.transpose(arrays.find_true_runs(mask)).tolist()


def _map_batches_to_rows(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch and build a DataFrame from the dictionaries it yields."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(list(func(batch)), arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _remove_passages_batch(texts: pa.Array, marks: pa.Array) -> pa.Array:
    fields = {
        "text": pa.string(),
        "removed_words": pa.int64(),
        "repeated_words": pa.int64(),
    }
    results = [
        (
            _remove_word_ranges(TextBatch(texts.slice(row, 1)), spans)
            if spans
            else (None, 0, 0)
        )
        for row, spans in enumerate(marks.to_pylist())
    ]
    return pa.array(results, pa.struct(fields))


def _remove_word_ranges(
    text: TextBatch, spans: list[dict]
) -> tuple[str | None, int, int]:
    """Remove the words in spans flagged ``cut``, along with their trailing whitespace."""
    word_offsets = np.append(text.tokens().starts, len(text.data))
    is_removed, is_repeated = np.zeros((2, len(word_offsets) - 1), bool)
    for span in spans:
        is_repeated[span["start"] : span["end"]] = True
        is_removed[span["start"] : span["end"]] |= span["cut"]
    starts, ends = arrays.find_true_runs(is_removed)
    retained_ranges = zip(
        [0, *word_offsets[ends]], [*word_offsets[starts], len(text.data)]
    )
    cleaned_text = (
        b"".join(text.data[start:end] for start, end in retained_ranges).decode()
        if len(starts)
        else None
    )
    return cleaned_text, int(is_removed.sum()), int(is_repeated.sum())
