"""Streaming jobs. Each ingests the available source files and returns the table it maintains."""
