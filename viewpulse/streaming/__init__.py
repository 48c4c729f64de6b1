"""Structured Streaming jobs with checkpointed state and replay-safe sinks."""
