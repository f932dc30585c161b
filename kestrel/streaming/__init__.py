"""Structured Streaming jobs: incremental sources, checkpointed running aggregates and sinks."""
