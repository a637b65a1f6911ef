"""Batch jobs that read landing folders and published tables, and publish new tables."""
