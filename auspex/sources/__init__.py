"""Readers and writers: landed feeds, stored tables, CSV import and export."""
