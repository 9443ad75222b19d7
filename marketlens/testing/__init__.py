"""Helpers to compare a Spark result with an independent statement of it."""
