"""Readers and writers: listing tables, CSV feeds and stored layers."""
