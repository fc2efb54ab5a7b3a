"""Readers: topics (or their Parquet mirrors), log files, the archive, the
keyed serving tables and the master lists."""
