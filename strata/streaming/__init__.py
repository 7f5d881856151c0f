"""Structured Streaming building blocks: file-stream sources and idempotent per-epoch sinks."""
