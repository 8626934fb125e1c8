"""Shared column expressions and ordered-scan helpers."""
