"""Readers and writers for feed files, extracts of ingested tables, the warehouse and exports."""
