"""Readers and writers for input tables, TSV files, releases and persisted job state."""
