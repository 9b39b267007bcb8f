"""DataFrame-to-DataFrame operators. They perform no I/O other than checkpointing."""
