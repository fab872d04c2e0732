"""Readers for the report's tables and archives, and the result sinks."""
