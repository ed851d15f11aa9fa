"""Readers and writers at the edges: landed responses, CSV staging, stored tables."""
