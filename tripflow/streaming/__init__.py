"""Structured Streaming: decode the ride message topic, land it in a table, publish rows as JSON."""
