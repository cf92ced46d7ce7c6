"""Structured Streaming jobs with checkpointed, restart-safe state."""
