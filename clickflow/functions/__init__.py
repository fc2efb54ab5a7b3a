"""Column expressions: wire-line fields, time buckets, action flags and scores."""
