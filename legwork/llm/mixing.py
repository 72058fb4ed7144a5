"""Mixing sources to target weights.

Each source first contributes as many full epochs as fit in its target. The remainder is a weighted
sample without replacement (Efraimidis and Spirakis, 2006): each document gets an exponential random
key divided by its quality, and documents are selected in key order until the target is reached.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    ln,
    log2,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from legwork.llm.documents import (
    document_key,
    explode_copies,
    spread,
    sanitized_text,
    split_words,
)
from legwork.operators.joins import broadcast_if_small
from legwork.workspace import materialize

MAX_EPOCHS = 3

_MIN_QUALITY, _MAX_QUALITY = 1e-9, 1e9
# A key band this narrow is expected to hold at most 0.1% of a source, for any quality distribution.
_BANDS_PER_DOUBLING = 256


def word_count() -> Column:
    """Return the default document size: the word count, or 0 for a null text."""
    return F.size(split_words(sanitized_text())).cast("long")


def prose_quality() -> Column:
    """Return the default quality score from 0 to 1, penalizing repeated words and symbol runs."""
    distinct_words = F.size(array_distinct(split_words(sanitized_text())))
    symbol_runs = regexp_count(sanitized_text(), lit(r"[!#$%&*<>|]+"))
    return try_divide(distinct_words, word_count() + 10 * symbol_runs)


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, repeating ``cycle`` over the sources by code point, nulls last."""
    order = col("source").asc_nulls_last()
    sources = documents.select("source").distinct().repartitionByRange(order)
    banded = materialize(sources.withColumn("band", spark_partition_id()))
    ranked = _with_prefix_sum(banded, lit(1), [], [order])
    weights = lit([float(weight) for weight in cycle])
    return ranked.select("source", weights[col("before") % len(cycle)].alias("weight"))


def plan_mixture(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count, for ``describe_mixture`` and ``apply_mixture``.

    The budget, ``budget_share`` of the total size, is allocated by ``weights``, a table of
    ``source, weight``. Each target is capped at ``max_epochs`` times the source size, and the
    excess is redistributed to the other sources. Documents are never split, so a source misses its
    target by at most half a document.

    A null source is treated like any other, and sources without a positive weight contribute
    nothing. A null size counts as zero, and documents with a null, NaN or non-positive quality are
    sampled last. Rows with the same source, id and text are sampled consecutively. Ties in the
    sampling key are broken by id. The plan is deterministic given the rows and ``seed``, and empty
    input produces an empty plan.
    """
    size = word_count() if size is None else greatest(size.cast("long"), lit(0))
    quality = (
        prose_quality() if quality is None else nanvl(quality.cast("double"), lit(0.0))
    )
    doc_metrics = spread(documents).select(
        _source_key().alias("origin"),
        document_key().alias("key"),
        size.alias("size"),
        least(greatest(quality, lit(_MIN_QUALITY)), lit(_MAX_QUALITY)).alias("quality"),
    )
    distinct_docs = materialize(
        doc_metrics.groupBy("origin", "key").agg(
            count("*").alias("rows"),
            *(F.max(name).alias(name) for name in ("size", "quality"))
        )
    )
    total_size = col("rows") * col("size")
    sources = distinct_docs.groupBy("origin").agg(
        F.sum(total_size).alias("source_size")
    )
    targets = _with_targets(sources, weights, budget_share, max_epochs)

    uniform = (shiftrightunsigned(xxhash64(lit(seed), "key"), 12) + 0.5) / 2**52
    keyed = distinct_docs.withColumn("draw", -ln(uniform) / col("quality"))
    banded = keyed.withColumn("band", floor(log2("draw") * _BANDS_PER_DOUBLING))
    cumulative = _with_prefix_sum(
        banded, total_size, ["origin"], [col("draw"), col("key")]
    )

    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remaining_budget = col("target") - epochs * col("source_size") - col("before")
    copies_in_budget = floor(remaining_budget / greatest("size", lit(1)) + 0.5)
    extra_copies = greatest(least(copies_in_budget, "rows"), lit(0))
    return (
        cumulative.join(targets, "origin")
        .withColumns({"epochs": epochs, "extra": extra_copies})
        .drop("draw", "band", "before")
    )


def describe_mixture(plan: DataFrame) -> DataFrame:
    """Return one row per input row, with its planned ``copies`` and their size as ``taken``."""
    copies = col("epochs") + (col("copy") < col("extra")).cast("long")
    return explode_copies(plan.withColumnRenamed("rows", "copies")).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        "origin.source",
        "quality",
        copies.alias("copies"),
    )


def apply_mixture(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document, with all its columns, as many times as the plan specifies.

    Rows with the same source, id and text are first deduplicated, keeping an arbitrary one.
    """
    keyed = documents.select(
        _source_key().alias("origin"),
        document_key().alias("key"),
        struct("*").alias("row"),
    )
    copies = (col("rows") * col("epochs") + col("extra")).alias("copies")
    planned = keyed.dropDuplicates(["origin", "key"]).join(plan, ["origin", "key"])
    return explode_copies(planned.select("row", copies)).select("row.*")


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))


def _with_targets(
    sources: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by water-filling until the budget is allocated or every source is capped."""
    weights = weights.filter("weight > 0").groupBy(_source_key().alias("origin"))
    weights = weights.agg(F.max("weight").cast("double").alias("weight"))
    sources = materialize(sources.join(weights, "origin", "left").fillna(0.0, "weight"))
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)

    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        allocated = F.sum(when(is_capped, cap).otherwise(0.0))
        remaining = F.sum("source_size") * float(budget_share) - allocated
        uncapped_weight = F.sum(when(~is_capped, weight))
        num_sources, next_scale = sources.agg(
            count("*"), try_divide(remaining, uncapped_weight)
        ).first()
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    targets = sources.withColumn("target", least(weight * scale, cap)).drop("weight")
    return broadcast_if_small(targets, num_sources)


def _with_prefix_sum(
    df: DataFrame, amount: Column, group_cols: list[str], order_cols: list[Column]
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` within each group.

    ``band`` must be non-decreasing in the sort order. To avoid shuffling a whole group into one
    partition, rows are sorted within each band and a second prefix sum runs over the band totals.
    """

    def sum_preceding(
        amount: Column, partition_cols: list[str], order_cols: list
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return (
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - amount
        )

    band_cols = [*group_cols, "band"]
    totals = df.groupBy(*band_cols).agg(F.sum(amount).alias("total"))
    offsets = totals.select(
        *band_cols, sum_preceding(col("total"), group_cols, ["band"]).alias("before")
    )
    prefix_sum = col("before") + sum_preceding(amount, band_cols, order_cols)
    return df.join(offsets, band_cols).withColumn("before", prefix_sum)
