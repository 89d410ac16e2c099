"""Readers and writers for record files, word lists, tagged files, settings and persisted tables."""
