"""Storage access for delivered files, the raw zone, Parquet tables and the catalog."""
