import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from legwork.llm import mixing, queries
from legwork.llm.documents import document_key
from legwork.session import create_literal_df
from tests.llm import corpus


def reference_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    targets = {}
    while weights:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(weights.pop(source) * scale, 3 * sizes[source])
    return targets


def weights(spark, **source_weights):
    return create_literal_df(
        spark, source_weights.items(), "source string, weight double"
    )


def test_targets_match_reference_and_are_met_within_half_a_document(spark, tmp_path):
    input_rows = [
        (100 + r["doc_id"], r["text"], "en", r["source"])
        for r in corpus.load_test_documents()
    ]
    input_rows += [
        (50, "", "en", "blank"),
        (51, "a b", "en", "\uffff"),
        (52, "a b c", "en", "🙂"),
    ]
    df = corpus.edge_case_documents(spark).unionByName(
        corpus.documents(spark, input_rows), True
    )
    sizes = Counter()
    for _, text, _, source in corpus.edge_case_rows() + input_rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, corpus.write_dataset(df, tmp_path)).collect():
        rows_by_source[row.source].append(row)

    assert sum(map(len, rows_by_source.values())) == df.count()
    for source, target in reference_targets(sizes).items():
        rows = rows_by_source[source]
        assert (
            {row.source_size for row in rows}
            == {sizes[source]}
            == {sum(r.size for r in rows)}
        )
        assert rows[0].target == pytest.approx(float(target))
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        epochs = target // max(sizes[source], 1)
        assert all(
            epochs * r.size <= r.taken <= min(epochs + 1, 3) * r.size for r in rows
        )


def test_samples_in_weighted_key_order_until_target_is_reached(spark):
    df = corpus.documents(
        spark, [corpus.generate_text(1 + n % 9, n) for n in range(600)]
    )
    quality = 1 + col("doc_id") % 4
    plan = mixing.plan_mixture(
        df, weights(spark, web=1), budget_share=0.4, quality=quality, seed=3
    )
    hashes = dict(df.select("doc_id", xxhash64(lit(3), document_key())).collect())
    rows = mixing.describe_mixture(plan).collect()
    rows.sort(
        key=lambda row: -math.log(hashes[row.doc_id] % 2**64 / 2**64) / row.quality
    )
    cumulative_size = 0
    for row in rows:
        assert row.copies == (cumulative_size + row.size / 2 <= row.target)
        cumulative_size += row.size
    sampled_by_quality = Counter(row.quality for row in rows if row.copies)
    assert sampled_by_quality[4] > 2 * sampled_by_quality[1] > 0


def test_prose_quality_penalizes_symbols_and_repetition(spark):
    texts = [
        corpus.generate_text(50, 1),
        "### ".join(corpus.words(50, 1)),
        "buy " * 50,
        None,
    ]
    df = corpus.documents(spark, texts)
    prose, symbols, repetitive, missing = (
        q for (q,) in df.select(mixing.prose_quality()).collect()
    )
    assert prose > 5 * max(symbols, repetitive) and missing is None


def test_mixture_replicates_rows_as_planned_regardless_of_partitioning(spark):
    hot_key_df = corpus.documents(spark, [(20, "the same row", "en", "hot")] * 3000)
    df = corpus.edge_case_documents(spark).unionByName(hot_key_df, True)
    weights_df = weights(spark, hot=1, books=2, web=9, news=0)
    plan = mixing.plan_mixture(df, weights_df)
    mixed_df = mixing.apply_mixture(df, plan)
    planned_copies = Counter()
    for row in mixing.describe_mixture(
        mixing.plan_mixture(df.repartition(3), weights_df)
    ).collect():
        planned_copies[row.doc_id] += row.copies
    assert mixed_df.columns == df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == +planned_copies
    assert (
        planned_copies[7] == 9
        and planned_copies[8] == planned_copies[None] == 0
        and 3000 < planned_copies[20] < 6000
    )


def test_empty_input_returns_empty_mixture(spark, tmp_path):
    folder = corpus.write_dataset(corpus.documents(spark, []), tmp_path)
    assert queries.source_mix(spark, folder).count() == 0
