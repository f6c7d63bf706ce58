"""Structured Streaming jobs: topic sources, foreachBatch sinks and stateful monitors."""
