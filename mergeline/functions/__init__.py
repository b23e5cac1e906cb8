"""Column-level cleansing expressions, all built from Spark SQL built-ins."""

from mergeline.functions.codes import (
    is_retired,
    normalised_status,
    recode_flag,
    recode_gender,
)
from mergeline.functions.dates import DATE_FORMATS, as_of_date, iso_date, parse_mixed_dates
from mergeline.functions.json_arrays import decode_json_array, title_case_array
from mergeline.functions.text import (
    blank_to_null,
    expand_street,
    fold_accents,
    strip_outer_whitespace,
    strip_spaces,
    title_case,
    upper_trimmed,
)

__all__ = [
    "DATE_FORMATS",
    "as_of_date",
    "blank_to_null",
    "decode_json_array",
    "expand_street",
    "fold_accents",
    "is_retired",
    "iso_date",
    "normalised_status",
    "parse_mixed_dates",
    "recode_flag",
    "recode_gender",
    "strip_outer_whitespace",
    "strip_spaces",
    "title_case",
    "title_case_array",
    "upper_trimmed",
]
