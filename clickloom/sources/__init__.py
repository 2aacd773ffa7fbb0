"""Readers for tables, raw lines and requests, and writers for job outputs."""
