"""Incremental refresh driven by arriving files (Structured Streaming)."""
