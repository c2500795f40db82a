"""Readers and parsers for external source data: chart files and service responses."""
