"""Structured Streaming jobs over the article and quote feeds."""
