"""Batched scatter-gather lookups of document hashes across the whole corpus.

Shuffling and sorting one row per hash costs far more than computing the hash, so requests are
batched into messages. One shuffle groups them by hash key, and a second returns the responses.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from legwork.llm import arrays
from legwork.llm.tiles import map_tiles
from legwork.sources.writing import input_bytes

_MESSAGE_SCHEMA = "tile long, sender long, content binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"tile": pa.int64(), "sender": pa.int64(), "content": pa.binary()}
)
_MIN_BUCKETS = 1024
_BUCKET_BYTES = 8 * 2**20


class RequestBatch(NamedTuple):
    """Requests (``questions``) and pass-through state (``keep``) for the documents in ``keys``.

    Requests are records whose ``topic`` field is a hash key. A batch should have at most one or two
    requests per hash key, so that a hot key does not skew its bucket.
    """

    keys: np.ndarray
    questions: np.ndarray
    keep: bytes


def scatter_gather(
    df: DataFrame,
    build_requests: Callable[[pa.RecordBatch], Iterable[RequestBatch]],
    handle_requests: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    finalize: Callable[[bytes, np.ndarray], Iterable[dict]],
    record_dtypes: tuple[np.dtype, np.dtype],
    output_schema: str,
) -> DataFrame:
    """Shuffle requests by hash key, then ``finalize`` each batch's state and responses into rows.

    ``handle_requests`` receives all requests for a subset of hash keys, sorted by key, and returns
    the indices of those it responds to along with the responses. ``finalize`` receives one response
    per key, in the same order. A retried task must produce the same request batches, so ``df``
    needs a deterministic row order.
    """
    request_dtype, response_dtype = record_dtypes
    num_buckets = max(input_bytes(df) // _BUCKET_BYTES, _MIN_BUCKETS)
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def scatter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, requests, state in (
            request_batch
            for batch in batches
            for request_batch in build_requests(batch)
        ):
            sender = xxhash.xxh3_64_intdigest(keys.tobytes()) - 2**63
            yield _serialize_messages(requests, requests["topic"] % num_buckets, sender)
            yield pa.record_batch(
                [[sender], [None], [state]], schema=_MESSAGE_ARROW_SCHEMA
            )

    def respond(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        bucket_sizes = arrays.row_sums(
            pc.binary_length(batch["content"]).to_numpy(), offsets
        )
        for start, end in split_by_size(bucket_sizes, _BUCKET_BYTES):
            state_messages, requests, senders = _deserialize_messages(
                batch[offsets[start] : offsets[end]], request_dtype
            )
            yield state_messages
            if len(requests):
                order = requests["topic"].argsort()
                request_indices, responses = handle_requests(requests.take(order))
                yield _serialize_messages(responses, senders[order[request_indices]], 0)

    def gather(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start, end in pairwise(offsets):
            state_messages, responses, _ = _deserialize_messages(
                batch[start:end], response_dtype
            )
            if len(responses):
                responses = responses.take(
                    np.unique(responses["topic"], return_index=True)[1]
                )
                output_rows = finalize(state_messages["content"][0].as_py(), responses)
                yield pa.RecordBatch.from_pylist(list(output_rows), arrow_schema)

    return map_tiles(
        map_tiles(df.mapInArrow(scatter, _MESSAGE_SCHEMA), respond, _MESSAGE_SCHEMA),
        gather,
        output_schema,
    )


def records(record_dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    result = np.empty(len(fields[0]), record_dtype)
    for name, values in zip(record_dtype.names, fields, strict=True):
        result[name] = values
    return result


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return index ranges of items whose ``sizes`` sum to roughly ``target_size``."""
    return pairwise(
        group_offsets(arrays.offsets_from_lengths(sizes)[:-1] // target_size).tolist()
    )


def group_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def _serialize_messages(
    items: np.ndarray, bucket_ids: np.ndarray, sender: int
) -> pa.RecordBatch:
    order = bucket_ids.argsort()
    items, bucket_ids = items.take(order), bucket_ids[order]
    offsets = group_offsets(bucket_ids)
    data = items.tobytes()
    payloads = [
        data[start:end] for start, end in pairwise((offsets * items.itemsize).tolist())
    ]
    return pa.record_batch(
        [bucket_ids[offsets[:-1]], [sender] * len(payloads), payloads],
        schema=_MESSAGE_ARROW_SCHEMA,
    )


def _deserialize_messages(
    messages: pa.RecordBatch, record_dtype: np.dtype
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return the state messages, the records decoded from the rest, and each record's sender."""
    is_state = messages["sender"].is_null()
    data_messages = messages.filter(pc.invert(is_state))
    counts = (
        pc.binary_length(data_messages["content"]).to_numpy() // record_dtype.itemsize
    )
    items = np.frombuffer(b"".join(data_messages["content"].to_pylist()), record_dtype)
    return (
        messages.filter(is_state),
        items,
        np.repeat(data_messages["sender"].to_numpy(), counts),
    )
