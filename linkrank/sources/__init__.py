"""Readers and writers for edge files, vectors, reports and stored tables."""
