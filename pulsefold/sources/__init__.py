"""Readers for input tables, drop folders and the exports they contain."""
