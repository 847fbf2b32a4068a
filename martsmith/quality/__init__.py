"""Data quality checks, contracts, profiling and the write-audit-publish gate."""
