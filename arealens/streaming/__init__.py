"""Structured Streaming jobs over landed delivery files, with checkpointed state."""
