"""JSON-array cells, as the patient feed stores given names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from mergeline.functions.text import title_case

# One complete JSON array and nothing else: Spark's reader stops at the closing
# bracket and would accept what follows. Possessive quantifiers keep long cells
# from being tried again in other ways.
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\.)*+"'
_ELEMENT = rf"(?:{_STRING}|null|true|false|-?[0-9][0-9.eE+-]*+)"
_ARRAY = rf"(?s)^\s*+\[\s*+(?:{_ELEMENT}\s*+(?:,\s*+{_ELEMENT}\s*+)*+)?+\]\s*+\z"


def decode_json_array(c: Column | str) -> Column:
    """Decode JSON array text into ``array<string>``.

    Elements keep their exact text (escapes decoded). A JSON null element stays
    a null element. Malformed text, a raw control character inside a string, a
    truncated array, text after the array or a bare value gives null.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(_ARRAY), F.from_json(col, ArrayType(StringType()), {"allowSingleQuotes": "false"}))


def title_case_array(arr: Column | str) -> Column:
    """Drop null elements, then title-case every element, keeping order."""
    col = F.col(arr) if isinstance(arr, str) else arr
    return F.transform(F.filter(col, lambda x: x.isNotNull()), title_case)
