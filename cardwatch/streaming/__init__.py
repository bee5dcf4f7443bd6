"""Structured Streaming forms of the feed loads and alert rules."""
