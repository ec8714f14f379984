"""Flagfall: loads, models, validates and analyses taxi and for-hire trip records on Apache Spark."""
