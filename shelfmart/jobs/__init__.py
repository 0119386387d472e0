"""Refresh entry points that write the stored marts."""
