"""Structured Streaming jobs that incrementally update tables as files, requests, loans and outcomes arrive."""
