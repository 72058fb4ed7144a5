from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from legwork.llm.bpe import resolve_tokenizer_path
from legwork.llm.queries import PACKING_TOKENIZER
from legwork.sources.datasets import read_dataset
from legwork.workspace import save_table
from tests.comparison import dataset_folder
from tests.llm import corpus


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    long_text = corpus.generate_text(2000, 20)
    # The password is a dummy value for this test.
    extra_rows = [
        (20, long_text),
        (21, f"{long_text} thin"),
        (22, f"{corpus.generate_text(40, 22)} password=abcDEF123456"),
    ]
    df = corpus.edge_case_documents(spark).unionByName(
        corpus.documents(spark, extra_rows), True
    )
    expected_dtypes, stage_outputs = df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == expected_dtypes
        df = save_table(stage(spark, df, str(tmp_path)), str(tmp_path / name))
        stage_outputs.append(df.collect())

    identified, deduplicated, redacted, mixed, pieces = stage_outputs
    id_counts = [
        Counter(row.doc_id for row in rows)
        for rows in (identified, deduplicated, redacted, mixed)
    ]
    assert id_counts[0] == Counter([-9, 4, 5, 6, 7, 7, 7, 8, 20, 21, 22, None])
    assert id_counts[1] == id_counts[2] == Counter([-9, 4, 5, 6, 7, 7, 20, 22, None])
    assert [row.text[-9:] for row in redacted if row.doc_id == 22] == [" [SECRET]"]
    assert all(row.n_chars == len(row.text) for row in redacted)
    assert id_counts[3][20] == 3 and id_counts[3][5] == 1
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == id_counts[3]


def test_pipeline_output_decodes_to_cleaned_documents(spark):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    texts = {row["doc_id"]: row["text"] for row in corpus.load_test_documents()}
    packed_tokens = {}
    for piece in (
        corpus_pipeline.run(spark, dataset_folder("sf0.001")).orderBy("start").collect()
    ):
        token_ids = packed_tokens.setdefault((piece.doc_id, piece.copy), [])
        token_ids += np.frombuffer(piece.token_ids, "<u4").tolist()
    for (doc_id, _), token_ids in packed_tokens.items():
        text = tokenizer.decode(token_ids[:-1])
        assert text == texts[doc_id] or "[SECRET]" in text
    first_copies = [texts[doc_id] for doc_id, copy in packed_tokens if copy == 0]
    assert 100 < len(first_copies) == len(set(first_copies)) < len(packed_tokens)


def test_mix_sources_uses_one_file_scan(spark):
    df = read_dataset(spark, dataset_folder("sf0.001"), "documents")
    assert corpus.count_file_scans(corpus_pipeline.mix_sources(spark, df, "")) == 1


def test_empty_input_returns_no_rows(spark, tmp_path):
    folder = corpus.write_dataset(corpus.documents(spark, []), tmp_path)
    assert corpus_pipeline.run(spark, folder).count() == 0
