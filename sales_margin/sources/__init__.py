"""Readers and writers for input tables, CSV files, persisted tables and the warehouse."""
