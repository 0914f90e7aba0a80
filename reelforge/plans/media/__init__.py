"""Sync the local media library to a cloud drive."""
