"""Readers for the shop's raw feeds and parsers for text formats."""
