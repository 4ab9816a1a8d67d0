"""Structured Streaming jobs: each reads a table as a stream of files, keeps its progress
in a checkpoint folder, and writes to a sink that a restart never duplicates."""
