"""Readers and writers for input tables, CSV corpora, stored tables and models."""
