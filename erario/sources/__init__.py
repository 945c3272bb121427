"""Readers for directory trees, raw exports, published files and named tables."""
