"""Whole jobs over a folder of input tables, each returning its result DataFrame."""
