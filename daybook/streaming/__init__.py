"""Structured Streaming pipelines with checkpointed state."""
