"""String cleansing expressions.

Every function here takes and returns a Spark ``Column`` and is built only from
built-in SQL functions, so it stays inside the JVM and whole-stage code
generation. Null in gives null out unless a docstring says otherwise.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented Latin letters and the base letter each one folds to, position by
# position. Capitals are derived from these with str.upper().
ACCENTED_LOWER = "áàâãäéèêëíîïóôöúùûüýçčďěĺľňŕšťůž"
UNACCENTED_LOWER = "aaaaaeeeeiiiooouuuuyccdellnrstuz"


@dataclass(frozen=True)
class StreetRule:
    """Replace ``abbreviation`` by ``expansion`` where it starts a word and,
    with ``whole_word``, also ends one. A word boundary is a change between a
    letter, digit or underscore (accented letters count as letters) and any
    other character. Matching is case-sensitive."""

    abbreviation: str
    expansion: str
    whole_word: bool = True

    def pattern(self) -> str:
        short = re.escape(self.abbreviation)
        # The text comes first, so that most places are passed over at its first letter.
        body = rf"{short}(?<!{_WORD}{short})"
        return body + (rf"(?!{_WORD})" if self.whole_word else "")


_WORD = r"[\p{L}\p{Nd}_]"

# Street-type abbreviations, applied in this order after title-casing.
STREET_ABBREVIATIONS: tuple[StreetRule, ...] = (
    StreetRule("Bd", "Boulevard"),
    StreetRule("Bld", "Boulevard"),
    StreetRule("Av", "Avenue"),
    StreetRule("R.", "Rue", whole_word=False),
)

# Leading or trailing Unicode whitespace (spaces, tabs, newlines, no-break spaces).
_OUTER_WHITESPACE = r"(?U)^\s+|(?<!\s)\s+$"
# Private-use character placed, with a space, after non-letters so that initcap
# starts a new word there; removed again afterwards.
_RUN_MARK = "\ue000"
# Where a mark is needed: initcap itself starts words after spaces, and spaces and
# digits have no capitals.
_RUN_END = r"([^\p{L} ])(?=[^\p{Nd} ])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and newlines stay."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Turn the empty string into null."""
    return F.nullif(_col(c), F.lit(""))


def strip_outer_whitespace(c: Column | str) -> Column:
    """Remove all leading and trailing Unicode whitespace."""
    return F.regexp_replace(_col(c), _OUTER_WHITESPACE, "")


def title_case(c: Column | str) -> Column:
    """Strip outer whitespace, then capitalise the first letter of every run of
    letters and lower-case the rest of the run.

    Any non-letter (hyphen, apostrophe, digit, space) ends a run, so
    ``aix-en-provence`` becomes ``Aix-En-Provence`` and ``221b`` becomes ``221B``.
    Spark's ``initcap`` only starts words after a space, so a marker and a
    space are put after other non-letters, ``initcap`` runs, and the markers
    are removed: three code-generated string passes, no per-row arrays.
    """
    marked = F.regexp_replace(strip_outer_whitespace(c), _RUN_END, "$1" + _RUN_MARK + " ")
    return F.replace(F.initcap(marked), F.lit(_RUN_MARK + " "), F.lit(""))


def upper_trimmed(c: Column | str) -> Column:
    """Strip U+0020 spaces at both ends and upper-case by Unicode rules."""
    return F.upper(strip_spaces(c))


def fold_accents(
    c: Column | str,
    accented: str = ACCENTED_LOWER,
    base: str = UNACCENTED_LOWER,
) -> Column:
    """Replace accented letters by their base letter, keeping case.

    The table is given as two equally long strings of lower-case letters; the
    capital forms are added automatically. Length in characters never changes.
    """
    if len(accented) != len(base):
        raise ValueError("accent table halves must have the same length")
    return F.translate(_col(c), accented + accented.upper(), base + base.upper())


def expand_street(c: Column | str, rules: Sequence[StreetRule] = STREET_ABBREVIATIONS) -> Column:
    """Title-case a street line, then apply the abbreviation rules in order.

    Every step takes the one before it once, so the line is title-cased once per row.
    """
    line = title_case(c)
    for rule in rules:
        line = F.regexp_replace(line, rule.pattern(), rule.expansion)
    return line
