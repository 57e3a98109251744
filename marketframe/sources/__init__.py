"""Readers of landed data and writers of stored tables."""
