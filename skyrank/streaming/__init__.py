"""Incremental jobs over option files that keep arriving in a folder."""
