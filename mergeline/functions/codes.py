"""Recoding of free-text codes: sex, research opt-out answers, id status."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from mergeline.functions.text import fold_accents, strip_spaces

# Sex tokens (after trimming and lower-casing) and the gender code they give.
# Anything else, including null, is "unknown".
GENDER_CODES: Mapping[str, Sequence[str]] = {
    "male": ("m", "1", "homme", "male", "h"),
    "female": ("f", "2", "femme", "female"),
}
UNKNOWN_GENDER = "unknown"

# Research opt-out answers (after trimming, accent folding and lower-casing).
# True means the person objects to research use. Anything else is null.
OPT_OUT_TRUE = ("o", "oui", "true", "1", "oppose")
OPT_OUT_FALSE = ("n", "non", "false", "0")

# Identifier status values after trimming, accent folding and upper-casing.
STATUS_ACTIVE = "ACTIF"
STATUS_RETIRED = "DEPRECIE"


def recode_gender(c: Column | str, codes: Mapping[str, Sequence[str]] = GENDER_CODES) -> Column:
    """Map a free-text sex token to male, female or unknown; never null."""
    token = F.lower(strip_spaces(c))
    out = None
    for code, tokens in codes.items():
        cond = token.isin(*tokens)
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out.otherwise(F.lit(UNKNOWN_GENDER))


def recode_flag(
    c: Column | str,
    true_tokens: Sequence[str] = OPT_OUT_TRUE,
    false_tokens: Sequence[str] = OPT_OUT_FALSE,
) -> Column:
    """Map a free-text yes/no answer to true, false or null."""
    token = F.lower(fold_accents(strip_spaces(c)))
    return F.when(token.isin(*true_tokens), F.lit(True)).when(token.isin(*false_tokens), F.lit(False))


def normalised_status(c: Column | str) -> Column:
    """Status stripped of spaces, accent-folded and upper-cased."""
    return F.upper(fold_accents(strip_spaces(c)))


def is_retired(status: Column | str) -> Column:
    """True for a retirement status such as ``DEPRECIE`` or `` déprécié``."""
    return normalised_status(status) == F.lit(STATUS_RETIRED)
