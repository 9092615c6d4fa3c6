"""Declared-schema readers for the landed tables and feed selection."""
