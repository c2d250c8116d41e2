"""Readers and writers for tables, CSV uploads, JSON requests and model bundles."""
