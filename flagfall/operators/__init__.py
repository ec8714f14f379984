"""Generic DataFrame operators with no trip-specific logic. Each keeps partitions balanced under heavy key skew."""
