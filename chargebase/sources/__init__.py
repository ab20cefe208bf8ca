"""Readers and writers: landed tables with declared schemas, CSV exports and stored tables."""
