import re
from random import Random

import pytest
import xxhash

from legwork.llm import queries, simhash
from legwork.llm.components import label_components
from legwork.session import create_literal_df
from tests.llm import corpus


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[pos : pos + 4] for pos in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_fingerprints_and_groups_match_brute_force(spark, tmp_path):
    input_rows = [
        (100 + row["doc_id"], row["text"]) for row in corpus.load_test_documents()
    ]
    df = corpus.edge_case_documents(spark).unionByName(
        corpus.documents(spark, input_rows), True
    )
    ids, fingerprints = zip(
        *(
            (row[0], reference_fingerprint(row[1]))
            for row in corpus.edge_case_rows() + input_rows
        )
    )
    groups = corpus.brute_force_components(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    result_df = queries.simhash_groups(spark, corpus.write_dataset(df, tmp_path))
    expected = zip(ids, (f"{bits:016x}" for bits in fingerprints), groups)
    assert corpus.sorted_rows(result_df.collect()) == corpus.sorted_rows(expected)
    assert len(set(groups)) < len(set(fingerprints))


@pytest.mark.parametrize("max_distance", [1, 4, 7])
def test_no_pairs_are_missed_at_max_distance_or_in_skewed_buckets(spark, max_distance):
    rng = Random(max_distance)

    def flip_random_bits(bits: int, count: int, bit_width: int = 64) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(bit_width), count))

    centres = [rng.getrandbits(64) for _ in range(150)]
    fingerprints = {
        flip_random_bits(centre, max_distance + i % 2)
        for i, centre in enumerate(centres)
    }
    fingerprints |= {
        *centres,
        *(flip_random_bits(centres[0], max_distance, 42) for _ in range(150)),
    }
    fingerprints = sorted(fingerprints)
    signed_rows = [
        (bits - (bits >> 63 << 64), i) for i, bits in enumerate(fingerprints)
    ]
    nodes_df = create_literal_df(spark, signed_rows, "node long, first_id long")
    components_df = label_components(
        nodes_df, simhash.link_fingerprints(nodes_df, max_distance, tile_rows=40)
    )
    expected = corpus.brute_force_components(
        range(len(fingerprints)),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )
    assert [
        row.component_id for row in components_df.orderBy("first_id").collect()
    ] == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    df = corpus.edge_case_documents(spark)
    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert corpus.sorted_rows(
        deduplicated_df.select("doc_id").collect()
    ) == corpus.sorted_rows([(-9,), (1,), (4,), (5,), (6,), (7,), (7,), (None,)])


def test_empty_input_returns_no_groups(spark):
    assert simhash.group_near_duplicates(corpus.documents(spark, [])).count() == 0
