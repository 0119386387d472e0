"""Relational building blocks the marts share and Spark has no single call for."""
