"""Marts and reports. Each function takes the sources and a RunConfig and returns a DataFrame."""
