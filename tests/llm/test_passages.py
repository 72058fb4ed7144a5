from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from legwork.llm import arrays, near_passages, passages, queries
from legwork.llm.compact_windows import PassageSearchConfig, build_compact_windows
from legwork.sources.datasets import read_dataset
from tests.comparison import dataset_folder
from tests.llm import corpus


def joined(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def repeats(spark, texts: list) -> list[tuple]:
    return sorted(
        map(
            tuple,
            passages.find_duplicate_passages(corpus.documents(spark, texts)).collect(),
        )
    )


def test_compact_windows_emit_each_passage_minhash_once():
    config = PassageSearchConfig(min_words=12, hashes=3, min_matches=2)
    texts = (
        corpus.generate_text(300, 1),
        "",
        corpus.generate_text(11, 2),
        corpus.generate_text(12, 3),
        "a b c " * 200,
    )
    shingles, offsets = config.shingles(corpus.batch(*texts))
    actual = [
        (doc_index, start, signature)
        for doc_index, signature, first, stop in zip(
            *build_compact_windows(shingles, offsets, config)
        )
        for start in range(first, stop)
    ]
    expected = [
        (
            doc_index,
            start,
            (doc_shingles[start : start + config.width] * multiplier)
            .min()
            .view(np.int64),
        )
        for doc_index, doc_shingles in enumerate(np.split(shingles, offsets[1:-1]))
        for start in range(len(doc_shingles) - config.width + 1)
        for multiplier in arrays.odd_multipliers(3)
    ]
    assert sorted(actual) == sorted(expected)


def test_removes_exact_duplicate_passages_and_preserves_clean_documents(spark):
    rows = (
        queries.repeated_passages(spark, dataset_folder("sf0.01"))
        .orderBy("doc_id")
        .collect()
    )
    seen_passages, seen_shingles = set(), set()
    for row, original in zip(rows, corpus.load_test_documents("sf0.01"), strict=True):
        words = original["text"].encode().lower().split()
        passage_hashes = [
            hash(tuple(words[pos : pos + 50])) for pos in range(len(words) - 49)
        ]
        shingles = [hash(tuple(words[pos : pos + 5])) for pos in range(len(words) - 4)]
        duplicate_positions = {
            pos + i
            for pos, h in enumerate(passage_hashes)
            if h in seen_passages
            for i in range(50)
        }
        assert (
            len(duplicate_positions)
            <= row.removed_words
            == len(words) - len(row.text.encode().split())
        )
        if sum(shingle in seen_shingles for shingle in shingles) < 36:
            assert row.text == original["text"] and row.source_doc_ids == []
        seen_passages.update(passage_hashes)
        seen_shingles.update(shingles)
    assert 50 < sum(row.removed_words > 0 for row in rows) < 300


def test_near_duplicate_passage_recall_on_sample_corpus(spark):
    def is_similar(left: list, right: list) -> bool:
        intersection_size = len(set(left) & set(right))
        return len(right) == len(left) and intersection_size >= 0.8 * len(
            {*left, *right}
        )

    shingles_by_doc = []
    postings = defaultdict(list)
    expected = set()
    for doc_index, row in enumerate(corpus.load_test_documents("sf0.01")):
        words = row["text"].encode().lower().split()
        shingles = [hash(tuple(words[pos : pos + 5])) for pos in range(len(words) - 4)]
        shifts = Counter(
            (n, source_pos - pos)
            for pos, shingle in enumerate(shingles)
            for n, source_pos in postings[shingle]
        )
        unmatched = set(range(len(shingles) - 45))
        for source, shift in (
            alignment for alignment, count in shifts.items() if count >= 10
        ):
            source_shingles = shingles_by_doc[source]
            unmatched -= {
                pos
                for pos in unmatched
                if pos + shift >= 0
                and is_similar(
                    shingles[pos : pos + 46], source_shingles[pos + shift :][:46]
                )
            }
        expected |= {
            (row["doc_id"], pos + 25)
            for pos in set(range(len(shingles) - 45)) - unmatched
        }
        shingles_by_doc.append(shingles)
        for shingle, pos in {
            shingle: pos for pos, shingle in enumerate(shingles)
        }.items():
            postings[shingle].append((doc_index, pos))

    df = read_dataset(spark, dataset_folder("sf0.01"), "documents")
    duplicates = passages.find_duplicate_passages(df).collect()
    removed = {
        (row.doc_id, pos) for row in duplicates for pos in range(row.start, row.end)
    }
    assert len(expected & removed) >= 0.99 * len(expected) > 10_000


def test_finds_exact_bounds_of_passages_with_at_least_fifty_words(spark):
    long_passage = corpus.words(50, 1)
    short_passage = corpus.words(49, 2)
    filler = [corpus.words(30 + seed, 10 + seed, "de") for seed in range(6)]
    first_text = joined(filler[0], long_passage, filler[1], short_passage, filler[2])
    second_text = joined(filler[3], short_passage, filler[4], long_passage, filler[5])
    assert repeats(spark, [first_text, second_text]) == [(1, 0, 116, 166, 30, 80)]


def test_matches_lightly_edited_but_not_heavily_edited_passages(spark):
    rng, texts = Random(3), []
    for pair in range(60):
        passage = corpus.words(120, pair)
        edited = list(passage)
        # Space the edits so that no 50-word window is an exact match.
        for pos in (85, 35) if pair < 50 else range(110, 0, -10):
            edited[pos : pos + rng.randint(0, 1)] = ["edited"]
        texts += [joined(passage), joined(corpus.words(40, 100 + pair, "es"), edited)]
    matched_pairs = {(doc_id, source) for doc_id, source, *_ in repeats(spark, texts)}
    assert matched_pairs == {(2 * pair + 1, 2 * pair) for pair in range(50)}


def test_finds_duplicate_despite_partial_matches_in_earlier_documents(spark):
    passage = corpus.words(60, 1)
    parts = passage[:35], passage[25:], passage, passage
    texts = [
        joined(corpus.words(60, 10 + n, "de"), part, corpus.words(60, 100 + n, "de"))
        for n, part in enumerate([*parts[:2] * 15, *parts[2:]])
    ]
    assert {duplicate[:4] for duplicate in repeats(spark, texts)} == {(31, 30, 60, 120)}


def repeated_words(spark, parts: list[list[str]]) -> set[tuple]:
    """Return (document ID, source document ID, position) for each duplicated word.

    Each part becomes a document, padded with 60 filler words on each side.
    """
    texts = [
        joined(corpus.words(60, 1000 + n, "de"), part, corpus.words(60, 5000 + n, "de"))
        for n, part in enumerate(parts)
    ]
    return {
        (*duplicate[:2], pos)
        for duplicate in repeats(spark, texts)
        for pos in range(*duplicate[2:4])
    }


def edited(passage: list[str], *positions: int) -> list[str]:
    """Build a synthetic near-duplicate by replacing the words at ``positions``."""
    return ["edited" if pos in positions else word for pos, word in enumerate(passage)]


def test_finds_near_duplicate_despite_partial_matches_and_older_versions(spark):
    quoted, revised, truncated = (corpus.words(60, seed) for seed in (1, 2, 3))
    parts = [*[quoted[:35], quoted[25:]] * 15, quoted, edited(quoted, 30)]
    parts += [edited(revised, 15, 45), revised, edited(revised, 30)]
    parts += [
        edited(truncated, 30)[:48],
        edited(truncated, 30)[12:],
        truncated,
        edited(truncated, 30),
    ]
    expected = {
        (doc_id, doc_id - 1, pos) for doc_id in (31, 34, 38) for pos in range(60, 120)
    }
    assert repeated_words(spark, parts) == expected


def test_finds_source_when_all_shingles_have_high_document_frequency(spark):
    originals = [corpus.words(60, seed) for seed in range(4)]
    parts = [
        part for passage in originals for part in (passage[:35], passage[25:])
    ] * 150
    parts += [*originals, *(edited(passage, 30) for passage in originals)]
    expected = {(1204 + n, 1200 + n, pos) for n in range(4) for pos in range(60, 120)}
    assert repeated_words(spark, parts) == expected


def test_probes_skip_frequent_shingles_at_removed_passage_boundary():
    shingles = np.arange(100, dtype=np.uint64)
    starts = np.arange(31, 35)
    doc_freqs = np.where(shingles >= 40, 5000, 0)
    sizes = np.full(100, 20)
    doc_freqs[39] = 2

    def get_probe_positions(removed_mask: np.ndarray) -> set[int]:
        probes = near_passages.choose_probes(
            shingles, starts, doc_freqs, sizes, removed_mask, PassageSearchConfig()
        )
        return {probe.at for probe in probes}

    assert get_probe_positions(np.arange(104) >= 40) == {39}
    assert max(get_probe_positions(np.arange(104) >= 60)) >= 40


def test_context_hash_depends_only_on_shared_shingles_and_repetition():
    def hash_context(seed: int, shared_positions: range, period: int = 100) -> int:
        shingles = np.append(
            1000 * seed + np.arange(100) % period, np.arange(100)
        ).astype(np.uint64)
        return near_passages.hash_contexts(
            shingles, np.array(shared_positions), PassageSearchConfig()
        )[100]

    shared_suffix = range(100, 200)
    assert hash_context(1, shared_suffix) == hash_context(2, shared_suffix)
    assert hash_context(1, range(99, 200)) != hash_context(2, range(99, 200))
    assert hash_context(1, shared_suffix, period=3) != hash_context(1, shared_suffix)


def test_pairwise_jaccard_matches_set_based_reference():
    query, source = np.split(np.random.default_rng(0).integers(12, size=70), [30])
    left, right = (
        [set(shingles[pos : pos + 8]) for pos in range(len(shingles) - 7)]
        for shingles in (query, source)
    )
    expected = [[len(a & b) / len(a | b) for b in right] for a in left]
    assert near_passages.pairwise_jaccard(query, source, 8).tolist() == expected


def test_frequent_passage_is_kept_only_in_first_document(spark):
    passage = corpus.words(70, 1)
    texts = [f"head{n}\n{joined(passage)}\ntail{n}" for n in range(1500)]
    rows = (
        passages.remove_duplicate_passages(corpus.documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        texts[0],
        *(f"head{n}\ntail{n}" for n in range(1, 1500)),
    ]
    assert {row.repeated_words for row in rows} == {70}
    assert {tuple(row.source_doc_ids) for row in rows[1:]} == {(0,)}


def test_edge_case_rows_are_unchanged_unless_they_duplicate_another_document(spark):
    periodic_rows = [
        (20, "x y " * 5000),
        (21, "Y x " * 40),
        (22, joined(*[corpus.words(60, 30)] * 2)),
    ]
    df = corpus.edge_case_documents(spark).unionByName(
        corpus.documents(spark, periodic_rows), True
    )
    expected = [
        (i, "" if i in (8, 21) else text)
        for i, text, *_ in corpus.edge_case_rows() + periodic_rows
    ]
    cleaned_df = passages.remove_duplicate_passages(df).select("doc_id", "text")
    assert corpus.sorted_rows(cleaned_df.collect()) == corpus.sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        passages.remove_duplicate_passages(corpus.documents(spark, [])).collect() == []
    )


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        PassageSearchConfig(min_words=4)
