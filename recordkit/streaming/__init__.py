"""Incremental and streaming versions of the landing-table jobs."""
