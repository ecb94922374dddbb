"""Readers of the input tables and files, and the writers of stored results."""
