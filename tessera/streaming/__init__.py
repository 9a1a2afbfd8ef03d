"""Continuous jobs: Structured Streaming readers, stateful queries and restart-safe sinks."""
