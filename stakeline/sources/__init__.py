"""Readers and writers for input tables, CSV files, reports and date-partitioned tables."""
