"""Readers that turn captured server text and catalogs into typed tables."""

from fleetscope.sources.tables import read_table

__all__ = ["read_table"]
