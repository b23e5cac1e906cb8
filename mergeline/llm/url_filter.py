"""Judging URLs by host rules and, where none fits, by how they are spelled.

Two character models are counted, one over the URLs that the rules allow and one
over those that they block. Each predicts a character from up to four before it and
falls back to shorter contexts as far as a context was seen too little
(Witten-Bell smoothing). How long a context may be depends on the URLs: strings that
make up too small a share of them are left to their shorter endings. A URL's score is
the mean log-likelihood difference of its characters; the threshold lies between the
scores of both kinds of known URLs.

The counts come from all URLs, yet the models have a bounded number of entries and can
be sent to every task. An entry says how much a string shifts the score against its
ending without the first character. A URL's score is therefore a plain sum over all
short strings in it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeline.llm.words import ascii_lower
from mergeline.session import write_and_reread

#: Characters that are told apart; ``*`` stands for all others.
ALPHABET = "*abcdefghijklmnopqrstuvwxyz0123456789./-_~%+=,@:"
#: What can follow a context: these characters or the end of the URL.
_OUTCOMES = len(ALPHABET) + 1
#: A character and the longest context before it.
LONGEST = 5
_KINDS = ("allow", "block")


@dataclass(frozen=True)
class HostRule:
    """``rule`` is a host and the start of a path, such as ``example.org/news/``."""

    rule: str
    allow: bool

    @property
    def verdict(self) -> str:
        return "allow" if self.allow else "block"

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


def host_of(url: Column) -> Column:
    """From the first ``://`` up to a slash, question mark, hash sign or the end,
    A to Z in lower case; empty for a null URL or one without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark, hash sign or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _strings(host: Column, path: Column) -> Column:
    """All strings of up to :data:`LONGEST` characters in a URL that starts with ``^``
    and ends with ``$``."""
    spelled = F.regexp_replace(ascii_lower(F.concat(host, path)), f"[^{ALPHABET[1:].replace('-', chr(92) + '-')}]", "*")
    spelled = F.concat(F.lit("^"), spelled, F.lit("$"))
    # Looking ahead without moving on finds the strings that overlap, too.
    return F.concat(*[F.regexp_extract_all(spelled, F.lit(f"(?=(.{{{n}}}))"), F.lit(1)) for n in range(1, LONGEST + 1)])


def spelling_model(known: DataFrame, largest: int = 20_000) -> tuple[DataFrame, float]:
    """Entries ``string`` and ``shift``, and the score of a character never seen.

    ``known`` has ``host``, ``path``, ``allowed`` and ``copies``. The mean score of a
    URL's characters is that of a character never seen, plus the shifts of all its
    strings over the number of its characters and its end. Strings seen less than once
    in ``largest`` characters have no entry, so there are at most ``largest`` for each length.
    """
    copies = lambda kind: F.sum(F.when(F.col("allowed") == (kind == "allow"), F.col("copies")).otherwise(0)).alias(kind)
    counts = known.select("allowed", "copies", F.explode(_strings(F.col("host"), F.col("path"))).alias("string"))
    counts = write_and_reread(counts.groupBy("string").agg(*map(copies, _KINDS)), "url-strings")
    n, seen = F.length("string"), F.col("allow") + F.col("block")
    total = counts.filter((n == 1) & (F.col("string") != "^")).agg(*[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in _KINDS]).first()
    counts = counts.filter(seen * largest >= total["allow"] + total["block"])

    context = F.expr("left(string, length(string) - 1)")
    after = counts.filter(n > 1).groupBy(context.alias("string")).agg(
        *[F.sum(k).alias(f"{k}_after") for k in _KINDS], *[F.count_if(F.col(k) > 0).alias(f"{k}_kinds") for k in _KINDS]
    )
    counts = write_and_reread(counts.join(after, "string", "left").fillna(0), "url-contexts")
    # How a context changes the chance of whatever was never seen after it.
    escape = lambda k: F.when(F.col(f"{k}_after") > 0, F.ln(F.col(f"{k}_kinds") / (F.col(f"{k}_after") + F.col(f"{k}_kinds")))).otherwise(0.0)
    counts = counts.withColumn("escape", escape("allow") - escape("block"))

    chances = [((F.col(k) + 1) / (total[k] + _OUTCOMES)).alias(f"{k}_chance") for k in _KINDS]
    unseen = math.log((total["block"] + _OUTCOMES) / (total["allow"] + _OUTCOMES))
    level = counts.filter(n == 1).select("*", *chances, F.col("escape").alias("escapes"))
    gain = F.when(F.col("string") == "^", 0.0).otherwise(F.ln(F.col("allow_chance") / F.col("block_chance")) - unseen)
    level = write_and_reread(level.withColumn("gain", gain).withColumn("shift", F.col("gain") + F.col("escape")), "url-level")
    levels = [level]
    for size in range(2, LONGEST + 1):
        ending = level.select(F.col("string").alias("_ending"), *[F.col(f"{k}_chance").alias(f"_{k}") for k in _KINDS], F.col("gain").alias("_gain"), F.col("escapes").alias("_escapes"))
        before = level.select(F.col("string").alias("_context"), *[F.col(f"{k}_{of}").alias(f"_{k}_{of}") for k in _KINDS for of in ("after", "kinds")], F.col("escapes").alias("_before"))
        level = counts.filter(n == size).withColumn("_ending", F.expr("substring(string, 2)")).withColumn("_context", context)
        level = level.join(ending, "_ending").join(before, "_context")
        chance = lambda k: F.when(
            F.col(f"_{k}_after") > 0, (F.col(k) + F.col(f"_{k}_kinds") * F.col(f"_{k}")) / (F.col(f"_{k}_after") + F.col(f"_{k}_kinds"))
        ).otherwise(F.col(f"_{k}"))
        level = level.select(*counts.columns, *[chance(k).alias(f"{k}_chance") for k in _KINDS], (F.col("escape") + F.col("_escapes")).alias("escapes"), "_gain", "_before")
        level = level.withColumn("gain", F.ln(F.col("allow_chance") / F.col("block_chance")) - unseen - F.col("_before"))
        level = write_and_reread(level.withColumn("shift", F.col("gain") - F.col("_gain") + F.col("escape")), "url-level")
        levels.append(level)
    return reduce(DataFrame.unionByName, [some.select("string", "shift") for some in levels]), unseen


def judge_urls(pages: DataFrame, rules: Sequence[HostRule], *, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict on every URL.

    Returns ``id_col``, ``host``, ``path``, ``rule`` (the longest that fits, or
    null), ``verdict`` (``allow`` or ``block``) and ``score`` (above 0: spelled like
    allowed URLs; null without characters). One row per input row, repeated rows
    included. URLs without characters or while the rules know only one kind of URL
    are allowed unless a rule blocks them. Other columns are ignored.
    """
    urls = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    longest = sorted(rules, key=lambda r: -len(r.rule))
    pick = lambda value: F.coalesce(*[F.when(r.fits(F.col("host"), F.col("path")), F.lit(value(r))) for r in longest], F.lit(None))
    urls = urls.withColumn("rule", pick(lambda r: r.rule).cast("string")).withColumn("allowed", pick(lambda r: r.allow).cast("boolean"))

    # Equal rows are judged once and return as often as they came.
    urls = urls.groupBy("id", "host", "path", "rule", "allowed").agg(F.count(F.lit(1)).alias("copies"))
    # URLs are short, yet taking them apart is work for all tasks, whatever their bytes.
    urls = write_and_reread(urls.repartition(urls.sparkSession.sparkContext.defaultParallelism), "urls")

    model, unseen = spelling_model(urls.filter("allowed is not null"))
    strings = urls.withColumn("string", F.explode(_strings(F.col("host"), F.col("path"))))
    # The model has a bounded number of entries, whatever the number of URLs.
    sums = strings.join(F.broadcast(model), "string", "left").groupBy(*urls.columns).agg(F.sum("shift").alias("shifts"))
    n_chars = F.length(F.concat("host", "path"))
    raw = F.when(n_chars > 0, F.coalesce("shifts", F.lit(0.0)) / (n_chars + 1) + unseen)
    scored = write_and_reread(sums.select(*urls.columns, raw.alias("raw")), "url-scores")

    mean = F.sum(F.col("raw") * F.col("copies")) / F.sum("copies")
    square = F.sum(F.col("raw") ** 2 * F.col("copies")) / F.sum("copies")
    spread = mean.alias("mean"), F.sqrt(F.greatest(square - mean**2, F.lit(0.0))).alias("spread")
    known = {r["allowed"]: r for r in scored.filter("allowed is not null and raw is not null").groupBy("allowed").agg(*spread).collect()}
    if len(known) == 2:
        good, bad = known[True], known[False]
        # Equally many spreads away from both means.
        wide, narrow = good["spread"] + 1e-9, bad["spread"] + 1e-9
        threshold = (good["mean"] * narrow + bad["mean"] * wide) / (wide + narrow)
    else:
        threshold = float("-inf")
    score = F.col("raw") - threshold
    allowed = F.coalesce("allowed", score >= 0, F.lit(True))
    again = F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))
    return scored.withColumn("_again", again).select(
        F.col("id").alias(id_col), "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict"), score.alias("score")
    )
