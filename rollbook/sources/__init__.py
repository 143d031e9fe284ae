"""Readers for source files and tables, and writers for job output."""
