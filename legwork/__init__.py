"""Ingest, validate, curate and analyse flight-delay records with Apache Spark."""

__version__ = "0.1.0"
