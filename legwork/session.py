"""Spark session creation and configuration.

Jobs run in the caller's session. A job that needs a setting overrides it only for the relevant
action and then restores the caller's value.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The JVM does not JIT-compile methods over 8,000 bytes, which whole-stage codegen can exceed when
# validating and cleaning wide records. Above this limit Spark generates smaller methods instead.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_DEFAULTS = {
    **CODEGEN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Backfills, iterative jobs and streams reuse more plans than the default 100-entry cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression slows wide plans down noticeably.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "legwork",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the launcher's setting applies."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override SQL settings within a ``with`` block. The overrides are visible to other threads."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def derive_session(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Create a session that inherits the config of ``spark``, overridden by ``settings``.

    Intended for streaming queries that outlive the call that starts them.
    """
    derived = spark.newSession()
    inherited = spark.conf.getAll.items() - derived.conf.getAll.items()
    for key, value in inherited:
        # A reused session may carry application-level configs, which cannot be set per session.
        with suppress(AnalysisException):
            derived.conf.set(key, value)
    for key, value in settings.items():
        derived.conf.set(key, value)
    return derived


def build_observation_session(spark: SparkSession) -> SparkSession:
    """Create a derived session for use with an ``Observation``.

    Using an observation makes a session non-serializable, which breaks models fitted in it. AQE's
    empty relation propagation is disabled because it would drop the observation from an empty plan.
    """
    rule = "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    return derive_session(spark, {"spark.sql.adaptive.optimizer.excludedRules": rule})


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame with ``rows`` inlined in the plan, so no Python worker is needed."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
