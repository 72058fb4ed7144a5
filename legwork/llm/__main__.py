"""Run a predefined corpus report and write the full result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from legwork.llm import queries
from legwork.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested report."""
    reports = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(prog="legwork.llm", description=__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument("--datasets", required=True, help="folder of Parquet datasets")
    parser.add_argument("--output", required=True, help="new folder for the result")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    reports[options.report](spark, options.datasets).write.parquet(options.output)


if __name__ == "__main__":
    main()
