"""Structured Streaming operators, and replay of stored readings as a stream."""
