import pytest

from legwork.llm.__main__ import main
from tests.llm import corpus


def test_runs_report_by_name(spark, tmp_path):
    folder = corpus.write_dataset(corpus.documents(spark, ["two words"]), tmp_path)
    options = [f"--datasets={folder}", f"--output={tmp_path}/counts"]
    main(["token_counts", *options])
    assert spark.read.parquet(f"{tmp_path}/counts").collect() == [(0, 9, 2, False)]
    with pytest.raises(SystemExit):
        main(["nothing", *options])
