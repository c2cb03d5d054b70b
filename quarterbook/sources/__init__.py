"""Readers for input tables, folder listings, ZIP archives and delimited text files."""
