"""Column expressions for words, times, JSON payloads and contact requests."""
