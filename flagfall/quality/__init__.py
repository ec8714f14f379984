"""Data quality checks, schema contracts and audits. They report problems and never drop rows."""
