"""Structured Streaming jobs over the transaction log, the text feed and analyst reviews."""
