"""Readers and writers: the raw CSV export and the stored warehouse."""
