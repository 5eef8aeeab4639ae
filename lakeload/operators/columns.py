"""Column-level steps applied to a batch before it is loaded."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from lakeload.plans import inputs as _inputs

# Unwrapped columns that come from a differently named document field; a drop list may name
# either the column or the field it came from.
DERIVED_FROM = {"device_type": "device"}


class ProtectedColumnError(ValueError):
    """The drop list names the merge key or a cursor column."""


def drop_columns(df: DataFrame, names: Iterable[str], protected: Iterable[str] = ()) -> DataFrame:
    """Remove top-level columns named in ``names``, matching without regard to case.

    Names that match nothing, or that name a nested path, are ignored. Dropping a
    ``protected`` column (a merge key or cursor) raises before anything is written.
    """
    wanted = {n.lower() for n in names}
    guard = {p.lower() for p in protected}
    hit = [c for c in df.columns
           if c.lower() in wanted or (c in DERIVED_FROM and DERIVED_FROM[c].lower() in wanted)]
    refused = [c for c in hit if c.lower() in guard]
    if refused:
        raise ProtectedColumnError(f"refusing to drop key or cursor column(s): {', '.join(refused)}")
    return df.drop(*hit)


def add_calendar(df: DataFrame, column: str) -> DataFrame:
    """Add integer ``year`` and ``month`` (UTC) of ``column``, keeping it.

    A source that already has a ``year`` or ``month`` column is refused rather than silently
    overwritten.
    """
    clash = [c for c in df.columns if c.lower() in ("year", "month")]
    if clash:
        raise ValueError(f"source already has calendar column(s): {', '.join(clash)}")
    return _inputs.with_calendar(df, column)


def inspect_batch(df: DataFrame, n: int = 5, order_by: list[str] | None = None,
                  show: bool = True) -> DataFrame:
    """Print a batch's schema and a preview of ``n`` rows; returns the preview rows.

    With ``order_by`` the preview is repeatable: a top-k per task, not a full sort.
    """
    if show:
        df.printSchema()
    preview = df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
    if show:
        preview.show(n, truncate=False)
    return preview
