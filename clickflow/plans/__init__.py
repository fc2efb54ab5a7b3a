"""Jobs: each reads named tables from a folder, runs operators and returns
the result as a DataFrame (writing to sinks where the job is a sink)."""
