"""Structured Streaming jobs: the speed layer and its stateful operators."""
