"""Structured Streaming jobs: each reads a source, keeps its progress in a
checkpoint and writes to a sink that a restart does not duplicate."""
