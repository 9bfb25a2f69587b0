"""Readers and writers for the line, export and series tables."""
