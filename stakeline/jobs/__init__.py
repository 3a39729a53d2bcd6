"""Idempotent batch jobs that combine operators with table and file I/O."""
