"""Flattening, schema discovery and loading for documents with arbitrary schemas."""
