"""Structured Streaming jobs that incrementally update tables as review files arrive."""
