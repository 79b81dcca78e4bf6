"""Readers: LibSVM line tables and files, named coordinate matrices, and
matrices derived from order and embedding tables."""
