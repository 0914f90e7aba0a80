"""Dated id exports from the second catalogue, and record linkage between the two catalogues."""
