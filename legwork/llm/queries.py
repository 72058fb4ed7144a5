"""Predefined corpus reports, one per operator.

Each query takes a SparkSession and a directory containing these datasets as ``<name>.parquet``:

- ``documents``: ``doc_id, text, lang, source``.
- ``labels``: ``doc_id, quality`` for a subset of documents, where 1 means trusted.
- ``embeddings``: ``vec_id, embedding, label``.

Tokenizer files are read from the directory set by the ``TOKENIZER_DIR`` environment variable.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from legwork.llm import (
    language,
    mixing,
    neighbours,
    packing,
    passages,
    personal_data,
    quality,
    secret_scan,
    simhash,
)
from legwork.llm.bpe import resolve_tokenizer_path
from legwork.llm.personal_examples import sample_examples
from legwork.llm.tagger import train_tagger
from legwork.llm.token_counts import count_tokens
from legwork.operators.joins import broadcast_if_small
from legwork.sources.datasets import read_dataset

SOURCE_WEIGHTS = (5, 2, 1)
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link and group near-duplicate vectors within each label, at a cosine threshold of 0.98."""
    return neighbours.find_near_duplicates(read_dataset(spark, sf_dir, "embeddings"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mixture."""
    documents = read_dataset(spark, sf_dir, "documents")
    weights = mixing.cyclic_weights(documents, SOURCE_WEIGHTS)
    return mixing.describe_mixture(mixing.plan_mixture(documents, weights))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    documents = read_dataset(spark, sf_dir, "documents")
    chunks = packing.pack_documents(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    return packing.with_checksums(chunks).drop("token_ids")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding 20% out of training for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    # Documents with a null doc_id belong to no fold and are also excluded from training.
    documents = read_dataset(spark, sf_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = language.fit_language_model(documents.filter("NOT held_out"))
    predictions = language.identify_languages(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect PII in each document using patterns and a tagger trained at query time."""
    documents = read_dataset(spark, sf_dir, "documents")
    findings = personal_data.find_personal_data(
        documents, train_tagger(sample_examples(documents))
    )
    return _build_span_report(
        findings, personal_data.BASE_KINDS, order=("rank", "start")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    deduplicated = passages.remove_duplicate_passages(
        read_dataset(spark, sf_dir, "documents")
    )
    has_repeat = (col("repeated_words") > 0).alias("has_repeat")
    metric_cols = "repeated_words", "removed_words", "source_doc_ids"
    return deduplicated.select("doc_id", has_repeat, *metric_cols, "text")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = simhash.group_near_duplicates(read_dataset(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute quality metrics and flags, using documents with ``quality = 1`` as trusted text."""
    documents = read_dataset(spark, sf_dir, "documents")
    trusted_ids = (
        read_dataset(spark, sf_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
        .distinct()
    )
    trusted = documents.join(
        broadcast_if_small(trusted_ids, trusted_ids.count()), "doc_id", "left_semi"
    )
    scored = quality.assess_quality(
        documents, quality.fit_log_ratios(trusted, documents)
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "score")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over 2,048 tokens."""
    documents = read_dataset(spark, sf_dir, "documents")
    counts = count_tokens(documents, resolve_tokenizer_path(COUNTING_TOKENIZER))
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect credentials in each document using patterns and structural validation."""
    findings = secret_scan.find_secrets(read_dataset(spark, sf_dir, "documents"))
    return _build_span_report(findings, secret_scan.BASE_KINDS, order=("start", "rank"))


def _build_span_report(
    found: DataFrame, kinds: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Count and hash the base spans, and serialize all spans as ``kind:start:end``.

    ``order`` lists the sort keys: ``start`` and ``rank`` (the position of the kind in ``kinds``).
    """

    def to_sortable_struct(span: Column) -> Column:
        rank = array_position(
            array_append(lit(list(kinds)), span["kind"]), span["kind"]
        )
        sort_keys = {"rank": rank, "start": span["start"]}
        entry = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(
            *(sort_keys[name].alias(name) for name in order), entry.alias("entry")
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            sort_array(transform(spans, to_sortable_struct))["entry"], ","
        )

    def count_base_spans(kind: str) -> Column:
        return size(F.filter("base_spans", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return found.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(col("base_spans")), 256).alias("base_sha256"),
        serialize_spans(concat("base_spans", "added_spans")).alias("spans"),
        size("added_spans").cast("long").alias("n_added"),
        (size("base_spans") + size("added_spans") > 0).alias("flagged"),
    )
