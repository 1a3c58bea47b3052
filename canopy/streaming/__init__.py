"""Structured Streaming stages of the online scoring pipeline."""
