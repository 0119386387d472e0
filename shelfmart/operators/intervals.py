"""Validity-interval joins: match fact rows to dimension rows valid on the fact's date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_on(day: Column, start: Column, end: Column, open_end: Column) -> Column:
    """start ≤ day ≤ coalesce(end, open_end): an open interval ends on ``open_end``."""
    return (start <= day) & (day <= F.coalesce(end, open_end))
