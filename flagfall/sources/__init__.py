"""Trip data sources: Parquet tables, monthly files, lookup files and relational databases."""
