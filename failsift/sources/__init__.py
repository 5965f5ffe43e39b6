"""Readers and writers for input tables, CSV files, reports, stored tables and scratch storage."""
