"""Text normalisations used when comparing or grouping dirty source values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_upper(c: Column | str) -> Column:
    """Surrounding white space removed and upper-cased (currency and country codes)."""
    return F.upper(F.trim(_col(c)))


def trim_lower(c: Column | str) -> Column:
    return F.lower(F.trim(_col(c)))


def email_norm(c: Column | str) -> Column:
    """Mailbox key: trimmed and lower-cased; empty becomes null."""
    e = trim_lower(c)
    return F.when(e != "", e)


def imdb_norm(c: Column | str) -> Column:
    """Normalised outside-catalogue id: trimmed, lower-cased, ``tt`` added before bare 7 or 8
    digits, and kept only if it then reads ``tt`` plus 7 or 8 digits."""
    s = trim_lower(c)
    s = F.when(s.rlike(r"^[0-9]{7,8}$"), F.concat(F.lit("tt"), s)).otherwise(s)
    return F.when(s.rlike(r"^tt[0-9]{7,8}$"), s)


def is_currency_code(c: Column | str) -> Column:
    """Three letters A to Z after trimming and upper-casing; null input is not a code."""
    return F.coalesce(trim_upper(c).rlike(r"^[A-Z]{3}$"), F.lit(False))
