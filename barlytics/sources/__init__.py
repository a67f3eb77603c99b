"""Readers for landed bar data, validation into clean tables, and table sinks."""
