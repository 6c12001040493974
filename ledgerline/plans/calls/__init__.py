"""Calls workload: support calls validated against telephony files and enriched."""
