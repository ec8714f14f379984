"""Detection of PII and the terms that can reveal it, using only built-in Spark functions."""
