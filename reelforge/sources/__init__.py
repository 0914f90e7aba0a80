"""Readers and writers: input tables, file formats, versioned stores and scratch space."""
