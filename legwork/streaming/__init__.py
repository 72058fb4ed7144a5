"""Structured Streaming jobs.

Each ``start_*`` function returns a running query that records its progress in ``checkpoint`` and
resumes from there after a restart. With ``every=None`` it processes the available data and stops;
with a trigger interval such as ``"1 minute"`` it keeps running.

Corrections arrive days late and must still be applied, so no job uses a watermark. State that
would grow with the number of legs is stored in Parquet rather than in executor memory.
"""
