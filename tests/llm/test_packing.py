import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from legwork.llm import bm25, packing, queries
from legwork.llm.bpe import resolve_tokenizer_path
from tests.comparison import dataset_folder
from tests.llm import corpus


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: np.array(
        [*tokenizer.encode(text or "").ids, 0], "<u4"
    ).tobytes()


def group_contiguous_pieces(
    pieces: list, key_cols: tuple[str, ...], position_col: str
) -> dict[tuple, list]:
    """Group pieces by key in position order, asserting that there are no gaps or overlaps."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        group = groups[tuple(piece[name] for name in key_cols)]
        assert (
            piece[position_col] == sum(previous.length for previous in group)
            and piece.length > 0
        )
        group.append(piece)
    return groups


def test_each_token_is_packed_once_and_only_last_sequence_is_short(spark, encode):
    pieces = queries.packed_pieces(spark, dataset_folder("sf0.001")).collect()
    pieces_by_doc = group_contiguous_pieces(pieces, ("doc_id",), "start")
    for row in corpus.load_test_documents():
        token_bytes, doc_pieces = encode(row["text"]), pieces_by_doc[row["doc_id"],]
        assert (
            sum(piece.length for piece in doc_pieces)
            == doc_pieces[0].doc_tokens
            == len(token_bytes) // 4
        )
        for piece in doc_pieces:
            assert piece.ids_crc32 == zlib.crc32(
                token_bytes[4 * piece.start :][: 4 * piece.length]
            )
    sequences = group_contiguous_pieces(pieces, ("sequence_id",), "offset").values()
    lengths = sorted(sum(piece.length for piece in sequence) for sequence in sequences)
    assert set(lengths[1:]) == {1024}


def test_edge_case_and_duplicate_rows_round_trip(spark, path, encode):
    rows = [row for row in corpus.edge_case_rows() if row[2] not in ("de", "es")]
    df = corpus.edge_case_documents(spark).filter(
        "NOT lang <=> 'de' AND NOT lang <=> 'es'"
    )
    pieces = packing.pack_documents(df, path, shard_bytes=50_000).collect()
    restored = [
        (doc_id, b"".join(piece.token_ids for piece in doc_pieces))
        for (doc_id, _), doc_pieces in group_contiguous_pieces(
            pieces, ("doc_id", "copy"), "start"
        ).items()
    ]
    assert Counter(restored) == Counter((row[0], encode(row[1])) for row in rows)


def test_different_texts_with_same_id_are_both_packed(spark, path, encode):
    pieces_df = packing.pack_documents(
        corpus.documents(spark, [(1, "one"), (1, "two")]), path
    )
    assert {bytes(piece.token_ids) for piece in pieces_df.collect()} == {
        encode("one"),
        encode("two"),
    }


def test_related_documents_share_sequences(spark, path):
    rng = Random(0)
    topics = [
        [f"{word}{topic}" for word in corpus.words(40, topic)] for topic in range(6)
    ]
    texts = [" ".join(rng.choices(topics[i % 6], k=25)) for i in range(120)]
    pieces = packing.pack_documents(corpus.documents(spark, texts), path, 256).collect()
    topic_order = [
        piece.doc_id % 6
        for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    ]
    assert sum(a != b for a, b in zip(topic_order, topic_order[1:])) == 5


def test_duplicates_are_packed_into_separate_sequences_when_possible(spark, path):
    rows = [(doc_id, corpus.generate_text(20, doc_id)) for doc_id in range(100)] * 3
    pieces = packing.pack_documents(corpus.documents(spark, rows), path, 256).collect()
    copies_per_sequence = Counter((piece.sequence_id, piece.doc_id) for piece in pieces)
    assert sum(count > 1 for count in copies_per_sequence.values()) <= 3


def test_duplicate_texts_are_sharded_evenly_regardless_of_partitioning(spark, path):
    df = corpus.documents(
        spark,
        [(1, corpus.generate_text(30, 1))] * 1500 + [corpus.generate_text(30, 1)] * 500,
    )
    first_run, second_run = (
        packing.pack_documents(input_df, path, shard_bytes=100_000).collect()
        for input_df in (df, df.repartition(5))
    )
    assert corpus.sorted_rows(first_run) == corpus.sorted_rows(second_run)
    docs_per_shard = Counter(
        piece.sequence_id >> 32 for piece in first_run if piece.start == 0
    )
    assert docs_per_shard.total() == 2000 and len(docs_per_shard) > 5
    assert max(docs_per_shard.values()) < 1.3 * 2000 / len(docs_per_shard)


def test_assembled_sequences_are_padded_to_sequence_length(spark, path, encode):
    pieces_df = packing.pack_documents(
        corpus.documents(spark, ["a b c d e f"]), path, 4
    )
    rows = (
        packing.assemble_sequences(pieces_df, 4, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    assert [row.piece_lengths for row in rows] == [[4], [3]]
    assert (
        b"".join(row.token_ids for row in rows) == encode("a b c d e f") + b"\7\0\0\0"
    )


def test_scores_match_bm25_formula():
    texts = ["cat dog, Dog bird", "dog dog dog fish", "bird", "fish", ""]
    index = bm25.Bm25Index(
        pa.array(texts), np.full(2**bm25.TERM_BITS, 1.5), mean_length=3
    )

    def term_weight(term_freq: int, doc_length: int) -> float:
        return (
            1.5 * term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * doc_length / 3))
        )

    assert index.scores(0, 32)[1:] == pytest.approx(
        [term_weight(3, 4), term_weight(1, 1), 0, 0]
    )
    assert not index.scores(4, 32).any()
    assert bm25.compute_idf(np.array([2]), 10) == pytest.approx(
        [math.log(1 + 8.5 / 2.5)]
    )


def test_finds_neighbour_by_lowest_weight_term_of_long_seed_document(spark, path):
    high_weight_terms = " ".join(f"term{i}" for i in range(40))
    texts = [
        f"{high_weight_terms} {high_weight_terms} light",
        high_weight_terms,
        "unrelated",
        "light",
    ]
    pieces_df = packing.pack_documents(corpus.documents(spark, texts), path).orderBy(
        "offset"
    )
    assert [piece.doc_id for piece in pieces_df.collect()] == [0, 1, 3, 2]


def test_common_and_rare_terms_contribute_to_score():
    texts = [corpus.words(200, seed) for seed in range(100)]
    term_counts = bm25.count_terms(
        *bm25.hash_terms(corpus.batch(*map(" ".join, texts)))
    )
    is_query_term = np.isin(
        term_counts.terms, term_counts.terms[: term_counts.offsets[1]]
    )
    weights = is_query_term * term_counts.counts * 2.2 / (term_counts.counts + 1.2)
    index = bm25.Bm25Index(
        pa.array(map(" ".join, texts)), np.ones(2**bm25.TERM_BITS), 200
    )
    assert index.scores(0)[1:] == pytest.approx(
        np.add.reduceat(weights, term_counts.offsets[1:-1])
    )


def test_rare_and_heavily_duplicated_rows_share_one_file_scan(spark):
    assert (
        corpus.count_file_scans(queries.packed_pieces(spark, dataset_folder("sf0.001")))
        == 1
    )


def test_empty_input_returns_no_pieces(spark, path):
    assert packing.pack_documents(corpus.documents(spark, []), path).count() == 0
