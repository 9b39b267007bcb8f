"""Scheduled batch jobs that maintain stored tables and are safe to rerun."""
