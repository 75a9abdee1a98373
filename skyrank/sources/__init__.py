"""Readers for the option tables and writers for stage outputs."""
