"""Structured Streaming forms of the sensor jobs, with checkpointed state."""
