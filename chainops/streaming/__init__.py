"""Structured Streaming jobs with checkpointed progress and restart-safe sinks."""
