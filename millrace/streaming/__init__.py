"""Structured Streaming versions of the reports, fed by landed files."""
