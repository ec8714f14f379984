"""Web archives (WARC, ISO 28500): a writer that deduplicates with revisit records and a corruption-tolerant reader."""
