"""Small synthetic text corpora for tests."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from legwork.llm.texts import TextBatch
from legwork.session import create_literal_df, session_settings
from tests.comparison import dataset_folder

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "node",
        "root",
        "row",
        "rows",
        "label",
        "count",
        "size",
        "copy",
        "copies",
        "band",
    ),
    *(
        "score",
        "kept",
        "fingerprint",
        "n_tokens",
        "base_spans",
        "removed_words",
        "shard",
        "a.b",
    ),
)

_SYLLABLES = {
    "en": "th he in er an re on at en nd ti es or wh ing".split(),
    "de": "sch ein ich ung keit ver ge ä ö ü ß pf tz zu".split(),
    "es": "ción ll ñ ue ar os ó í ja co do mente".split(),
}


def words(count: int, seed: int, lang: str = "en") -> list[str]:
    """Generate random words, varied enough that lists from different seeds share no 5-gram."""
    rng = Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_text(word_count: int, seed: int, lang: str = "en") -> str:
    return " ".join(words(word_count, seed, lang))


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a DataFrame from texts (IDs from 0) or ``(doc_id, text[, lang[, source]])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    rows = [row + ("en", "web")[len(row) - 2 :] for row in rows]
    rows_with_length = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return create_literal_df(spark, rows_with_length, DOCUMENT_SCHEMA)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, duplicates and ID reuse."""
    return [
        (1, None, "en", "web"),
        (2, "", None, None),
        (3, " \t\r\n\v\f ", "en", "web"),
        (4, "one", "en", "web"),
        (5, generate_text(30_000, 5), "en", "books"),
        (6, "a" * 100_000 + " " + "7" * 20_000, "en", "books"),
        (7, generate_text(80, 7), "en", "web"),
        (7, generate_text(80, 7), "en", "web"),
        (7, generate_text(80, 8, "de"), "de", "web"),
        (8, generate_text(80, 7), None, "news"),
        (None, generate_text(80, 9, "es"), "es", None),
        (None, None, None, None),
        (-9, "É\u0301t\u00a0é 中文 🙂 \x00 İ\u2028x <|endoftext|> ΟΔΟΣ", "en", "Ünï"),
    ]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return ``edge_case_rows`` with extra columns whose names collide with operator columns."""
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return documents(spark, edge_case_rows()).select("*", *extra_columns)


def load_test_documents(folder: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{dataset_folder(folder)}/documents.parquet").to_pylist()


def write_dataset(df: DataFrame, folder, name: str = "documents") -> str:
    """Write a DataFrame as a Parquet dataset for the built-in queries."""
    pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def count_file_scans(df: DataFrame) -> int:
    """Count file scans in the physical plan, with AQE disabled so that shuffle reuse is visible."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return (
            df.select("*")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("FileScan")
        )


def batch(*texts: str) -> TextBatch:
    return TextBatch(pa.array(texts, pa.string()))


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def brute_force_components(ids: list, has_edge) -> list:
    """Return the smallest ID in each position's connected component, given ``has_edge(i, j)``."""
    groups = [{position} for position in range(len(ids))]
    for i in range(len(ids)):
        for j in range(i):
            if groups[i] is not groups[j] and has_edge(i, j):
                groups[i] |= groups[j]
                for member in groups[i]:
                    groups[member] = groups[i]
    return [
        min((ids[i] for i in group if ids[i] is not None), default=None)
        for group in groups
    ]
