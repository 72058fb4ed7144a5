"""Post-load audits of storage listings and the curated table."""
