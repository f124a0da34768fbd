"""Readers and writers for raw tables, CSV exports, word files and stored result tables."""
