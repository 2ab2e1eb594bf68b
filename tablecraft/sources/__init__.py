"""Readers, writers, catalog registration and declared schemas of the source tables."""
