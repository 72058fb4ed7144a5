"""Saving and logging a job's data quality findings, with bounded log output."""

import logging

from pyspark.sql import DataFrame

from legwork.workspace import new_shared_path, save_table

MAX_LOGGED_FINDINGS = 20


def report_findings(
    log: logging.Logger, findings: DataFrame, name: str, message: str
) -> None:
    """Write all findings to a table in the shared folder, and log its path and first few rows.

    ``message`` is a logging format string with one placeholder per column. No table is written if
    there are no findings.
    """
    if findings.isEmpty():
        return
    folder = new_shared_path(findings.sparkSession, name)
    saved = save_table(findings, folder)
    for finding in saved.orderBy(*saved.columns).take(MAX_LOGGED_FINDINGS):
        log.warning(message, *finding)
    log.warning("all %d findings are in the Parquet table %s", saved.count(), folder)
