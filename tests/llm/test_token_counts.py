import json
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from legwork.llm import queries
from legwork.llm.bpe import ArrayTokenizer, MergeTable, resolve_tokenizer_path
from legwork.llm.token_counts import count_tokens
from tests.llm import corpus

FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "\u2028",
        "\u3000",
        "\u0085",
        "\x1c",
        "\x00",
    ),
    *(
        "a",
        "aaa",
        "The",
        "ÉTÉ",
        "e\u0301",
        "\u0301",
        "İ",
        "ΟΔΟΣ",
        "ß",
        "中",
        "🙂",
        "\u0338",
    ),
    *("'s", "'LL", "'", ".", "...", "!", "-", "<", "|", ">", "=", "12", "²"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12
).map("".join)


@pytest.fixture(
    scope="module", params=[queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def both(request):
    path = resolve_tokenizer_path(request.param)
    return ArrayTokenizer(path), Tokenizer.from_file(path)


@settings(max_examples=600, deadline=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_token_ids_match_reference_tokenizer(both, texts):
    array_tokenizer, reference_tokenizer = both
    token_ids, offsets = array_tokenizer.encode(corpus.batch(*texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected
    assert array_tokenizer.count(corpus.batch(*texts)).tolist() == list(
        map(len, expected)
    )


def test_merges_lowest_rank_pair_per_sequence_left_to_right():
    a, b, aa, ab = range(4)
    merges = MergeTable([(a, b, ab), (a, a, aa)])
    symbols = np.array([a, a, a, a, a, b, a, b])
    is_last = np.array([0, 0, 1, 0, 0, 1, 1, 1], bool)
    assert merges.apply(symbols, is_last).tolist() == [aa, -1, a, a, ab, -1, a, b]


def test_token_counts_match_reference_for_sample_and_edge_case_documents(
    spark, tmp_path
):
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    extra_rows = [(row["doc_id"], row["text"]) for row in corpus.load_test_documents()]
    extra_rows += [(-1, "a " * 2048), (-2, "a " * 2049)]
    df = corpus.edge_case_documents(spark).unionByName(
        corpus.documents(spark, extra_rows), True
    )
    expected = []
    for doc_id, text, *_ in corpus.edge_case_rows() + extra_rows:
        n_tokens = len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        expected.append((doc_id, len((text or "").encode()), n_tokens, n_tokens > 2048))
    counts_df = queries.token_counts(spark, corpus.write_dataset(df, tmp_path))
    assert corpus.sorted_rows(counts_df.collect()) == corpus.sorted_rows(expected)


def test_empty_input_returns_no_counts(spark):
    path = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    assert count_tokens(corpus.documents(spark, []), path).collect() == []


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(queries.PACKING_TOKENIZER)).read_text("utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not supported"):
        ArrayTokenizer(str(tmp_path / "other.json"))
