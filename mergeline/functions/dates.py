"""Date parsing and rendering expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts, tried in this order; the first that matches wins.
DATE_FORMATS: tuple[str, ...] = ("yyyy-MM-dd", "yyyy/MM/dd", "dd/MM/yyyy", "dd-MM-yyyy")

_FIELD_WIDTHS = {"yyyy": 4, "MM": 2, "dd": 2}


def _shape_regex(fmt: str) -> str:
    """A full-match regex for the digit layout of a date format.

    Spark's parser alone would accept some near misses, so each format is
    guarded by an exact shape: fixed-width ASCII digits and literal separators.
    """
    out, i = [], 0
    while i < len(fmt):
        for token, width in _FIELD_WIDTHS.items():
            if fmt.startswith(token, i):
                out.append("[0-9]{%d}" % width)
                i += len(token)
                break
        else:
            out.append(re.escape(fmt[i]))
            i += 1
    # \z rather than $: $ would also accept a trailing line break.
    return "^" + "".join(out) + r"\z"


def parse_mixed_dates(c: Column | str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse text into a date using the first format whose shape matches the
    whole string and that gives a real calendar date; otherwise null.

    Nothing is trimmed: padded, one-digit, time-suffixed or impossible values
    (such as 31/02) all give null.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(
        *[F.when(col.rlike(_shape_regex(f)), F.try_to_date(col, f)) for f in formats]
    )


def iso_date(c: Column | str) -> Column:
    """Render a date as ten-character ``yyyy-MM-dd`` text; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, "yyyy-MM-dd")


def as_of_date(as_of: date | str | None) -> Column:
    """The reference day for validity checks: a fixed day, or today."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, date) else date.fromisoformat(as_of))
