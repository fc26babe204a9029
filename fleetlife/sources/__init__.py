"""Readers and writers for fleet tables, text files, report directories and keyed tables."""
