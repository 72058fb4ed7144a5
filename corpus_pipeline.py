"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the dataset directory. All stages
except the last preserve the document schema. See each operator's docstring for how it handles edge
cases. An empty input passes through every stage and produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from legwork.llm import language, mixing, packing, secret_scan, simhash
from legwork.llm.bpe import resolve_tokenizer_path
from legwork.llm.documents import temp_column_name
from legwork.llm.queries import PACKING_TOKENIZER, SOURCE_WEIGHTS
from legwork.sources.datasets import read_dataset
from legwork.workspace import new_shared_path, save_table, scratch_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a model on the labelled languages and drop documents that clearly match none of them.

    Null and empty texts are dropped. Unlabelled documents are scored on their text like any other.
    """
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash group to a single row, keeping the smallest document id."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in every text and recompute ``n_chars`` for the texts that changed."""
    original_hash_col = temp_column_name()
    redacted = secret_scan.redact_secrets(
        docs.withColumn(original_hash_col, xxhash64("text"))
    )
    is_changed = col(original_hash_col) != xxhash64("text")
    n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).drop(original_hash_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    plan = mixing.plan_mixture(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixing.apply_mixture(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including repeats, and pack related documents into sequences.

    Returns one row per document chunk.
    """
    return packing.with_checksums(
        packing.pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` dataset.

    Each stage's output is written to the shared directory as Parquet and read back. Only the final
    output is retained.
    """
    docs = read_dataset(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark, "corpus") as save_intermediate:
        for _, stage in intermediate_stages:
            docs = save_intermediate(stage(spark, docs, sf_dir))
        return save_table(
            final_stage(spark, docs, sf_dir), new_shared_path(spark, "sequences")
        )
