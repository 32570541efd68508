"""Readers of the forecast tables and parsers of the forecast file system."""
