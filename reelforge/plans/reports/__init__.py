"""Reporting tables that combine the catalogue with enrichment data."""
