"""Readers and writers for the store's tables."""
