"""Readers for the raw tables and external sources, and the table sinks."""
