"""Structured Streaming forms of the decode jobs and the reports."""
