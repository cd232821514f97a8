"""Ranked, accent-insensitive Spanish product search, evaluated in batch over a table of search terms."""
