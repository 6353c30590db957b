"""Structured Streaming: extract files as they land, and practice cell totals kept current."""
