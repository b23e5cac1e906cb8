"""Small tables with the cases that operators have to bear. All texts are made up."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ba", "do", "ki", "lo", "mu", "ne", "ra", "su") for b in ("n", "r", "st", "ll", "mp", "ck", "")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    text = " ".join(pick.choice(WORDS) + ("." if pick.random() < 0.1 else "") for _ in range(n))
    return text[:1].upper() + text[1:]


def odd_documents() -> list[tuple]:
    """Rows of (doc_id, text, source): nulls, empties, repeats, long and strange texts."""
    rows = [(i, prose(i, 40 + 9 * i), f"host{i % 3}") for i in range(30)]
    rows += [(100, None, "host0"), (101, "", "host1"), (102, " \n\t ", None), (103, "word", "host2")]
    rows += [(104, prose(4, 76), "host1"), (105, prose(4, 76), None), (104, prose(4, 76), "host1")]
    rows += [(None, "no id here", "host0"), (106, "x" * 50_000, "host0"), (107, prose(9, 20_000), "host1")]
    rows += [(108, "a  b   c \n\n d e f <|endoftext|> g", "host2"), (109, "漢字 ÉTÉ été \x1c 👩‍🚀", "é")]
    return rows


SCHEMA = "doc_id long, text string, source string"


def odd_table(spark):
    """The odd rows with extra columns named as operators name their own."""
    from pyspark.sql import functions as F

    clashing = ("id", "size", "rank", "n_words", "document", "kept", "component_id", "host", "digest", "copies")
    return spark.createDataFrame(odd_documents(), SCHEMA).select("*", *[F.lit("extra").alias(c) for c in clashing])


def empty_table(spark):
    return spark.createDataFrame([], SCHEMA)
