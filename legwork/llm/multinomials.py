"""Per-class counts of hashed features over a corpus."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.llm.documents import spread, sanitized_text
from legwork.llm.texts import TextBatch, iter_text_batches
from legwork.workspace import materialize


def count_features(
    labelled: DataFrame,
    extract_features: Callable[[TextBatch], np.ndarray],
    num_buckets: int,
    max_labels: int,
) -> dict[str, np.ndarray]:
    """Return the feature counts per hash bucket for each ``label`` that has any features.

    Each task pre-aggregates its rows, so a dominant label does not skew the shuffle. The result has
    at most ``max_labels`` times ``num_buckets`` entries; more labels raise ``ValueError``.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in pc.unique(batch["label"]):
                counts = np.zeros(num_buckets, np.int64)
                for texts in iter_text_batches(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    counts += np.bincount(
                        extract_features(texts), minlength=num_buckets
                    )
                buckets = np.flatnonzero(counts)
                labels = pa.repeat(label, len(buckets))
                yield pa.record_batch(
                    {"label": labels, "bucket": buckets, "hits": counts[buckets]}
                )

    bucket_counts = materialize(
        spread(
            labelled.filter("label IS NOT NULL").select(
                "label", sanitized_text().alias("text")
            )
        )
        .mapInArrow(count_partition, "label string, bucket long, hits long")
        .groupBy("label", "bucket")
        .agg(F.sum("hits").alias("hits"))
    )
    if (num_labels := bucket_counts.select("label").distinct().count()) > max_labels:
        raise ValueError(
            f"found {num_labels} different labels, but expected at most {max_labels}"
        )

    table = bucket_counts.toArrow()
    totals = {}
    for label in sorted(pc.unique(table["label"]).to_pylist()):
        rows = table.filter(pc.equal(table["label"], label))
        totals[label] = np.bincount(
            rows["bucket"].to_numpy(), rows["hits"].to_numpy(), num_buckets
        )
    return totals
