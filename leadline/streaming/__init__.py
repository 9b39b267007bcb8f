"""Structured Streaming jobs that stop and resume from a checkpoint."""
