"""Readers for the input tables and files, and the store that products are published to."""
