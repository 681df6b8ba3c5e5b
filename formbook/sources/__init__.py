"""Readers for the raw feeds and writers for job outputs."""
