"""Generic DataFrame operators: deduplication, incremental loads, checks, graphs."""
