"""Populate the four enrichment stores, merge in legacy stores and plan upcoming requests."""
