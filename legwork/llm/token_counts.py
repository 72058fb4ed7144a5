"""Per-document token counts."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from legwork.llm.bpe import ArrayTokenizer
from legwork.llm.documents import with_text_metrics
from legwork.llm.texts import TextBatch

TOKEN_LIMIT = 2048

# BPE merges run once per distinct word in a batch, so larger batches repeat less work.
_BATCH_BYTES = 8 * 2**20


def count_tokens(
    documents: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every row, without a shuffle.

    Counts match the ``tokenizers`` library on the full text, without added special tokens or
    truncation. Null text is treated as empty. Existing columns with these names are overwritten.
    The tokenizer file is read only on the driver.
    """
    tokenizer = ArrayTokenizer(tokenizer_path)

    def compute_metrics(texts: TextBatch) -> dict:
        return {"n_bytes": np.diff(texts.offsets), "n_tokens": tokenizer.count(texts)}

    counts_df = with_text_metrics(
        documents, compute_metrics, "n_bytes long, n_tokens long", _BATCH_BYTES
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)
