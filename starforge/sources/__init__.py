"""Readers and writers: raw tables, extract files, landing lines, the table store."""
