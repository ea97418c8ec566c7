"""Readers for topic exports, topic streams, stored tables and JSON-lines files."""
