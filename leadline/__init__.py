"""PySpark jobs that turn keyed event logs into word counts and sales leads."""

__version__ = "0.1.0"
