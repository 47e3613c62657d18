"""Structured Streaming jobs that incrementally update cleaned rows and summaries as files arrive."""
