"""Display labels for report figures, built with JVM-side string functions.

One-place numbers use ``format_number``, which rounds the exact binary value of a
double with ties to even, like Python's ``format(x, ',.1f')``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridewire.functions.columns import as_column


def _guard(value: Column, label: Column) -> Column:
    return F.when(value.isNotNull(), label)


def format_duration(seconds: Column | str) -> Column:
    """Seconds as ``HH:MM:SS``; fractions are dropped and hours never wrap (``100:00:00``)."""
    s = as_column(seconds)
    total = F.floor(s).cast("bigint")
    h = F.floor(total / 3600).cast("bigint")
    m = F.floor((total % 3600) / 60).cast("bigint")
    sec = (total % 60).cast("bigint")
    return _guard(s, F.format_string("%02d:%02d:%02d", h, m, sec))


def one_place(value: Column | str, unit: str = "", separators: bool = False) -> Column:
    """One decimal place plus a unit suffix, with or without thousands separators."""
    v = as_column(value)
    text = F.format_number(v.cast("double"), 1)
    if not separators:
        text = F.regexp_replace(text, ",", "")
    return _guard(v, F.concat(text, F.lit(unit)))


def integer_text(value: Column | str, unit: str = "", separators: bool = False) -> Column:
    """A whole number (already rounded) as text plus a unit suffix."""
    v = as_column(value)
    text = F.format_number(v.cast("bigint"), 0) if separators else v.cast("bigint").cast("string")
    return _guard(v, F.concat(text, F.lit(unit)))
