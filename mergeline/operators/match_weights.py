"""How strongly agreement speaks for two records being one person, learnt without labels.

All pairs of persons are counted by pattern: which compared columns are known on both
sides, and which of these agree. No pair is ever formed, since k persons with equal
values make k * (k - 1) / 2 pairs. Expectation maximisation then splits every pattern's
pairs into those that agree by chance and those that are the same person.
"""

from __future__ import annotations

from math import log2, prod

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeline.functions.codes import UNKNOWN_GENDER
from mergeline.functions.text import blank_to_null, strip_spaces

COMPARED = ("birth_name", "first_given_name", "birth_date", "gender")
#: Columns that agree by chance more often than this are weighed, but do not help to tell
#: which pairs are the same person. Gender follows from the given name, for one.
MOST_BY_CHANCE = 0.2
_SUBSETS = range(1 << len(COMPARED))
_SCHEMA = "column_name string, random_share double, match_share double, agree_weight double, differ_weight double"


def compared_values(persons: DataFrame) -> DataFrame:
    """``master_id`` and the compared columns, null where a value is not known."""
    gender = F.when(F.col("gender") != UNKNOWN_GENDER, F.col("gender"))
    return persons.select("master_id", "birth_name", F.get("given_names", 0).alias("first_given_name"), "birth_date", gender.alias("gender"))


def pair_patterns(values: DataFrame) -> dict[tuple[int, int], float]:
    """Pairs of distinct persons by ``(known, same)``: bit sets of the compared columns
    that both know, and that agree."""
    known = sum((F.when(F.col(c).isNotNull(), 1 << i).otherwise(0) for i, c in enumerate(COMPARED)), F.lit(0))
    keys = [F.struct(F.lit(s).alias("same"), *[F.when(F.lit(bool(s >> i & 1)), F.col(c)).alias(c) for i, c in enumerate(COMPARED)]) for s in _SUBSETS]
    # Every person once for each set of columns that it knows.
    rows = values.select(known.alias("known"), F.explode(F.array(*keys)).alias("key")).filter("key.same & known = key.same")
    counts = rows.groupBy("key", "known").agg(F.count(F.lit(1)).cast("double").alias("n"))
    groups = counts.groupBy("key").agg(F.collect_list(F.struct("known", "n")).alias("parts"), F.sum("n").alias("n")).filter("n > 1")

    def pairs(x, y):
        between = F.when(x["known"] < y["known"], x["n"] * y["n"]).when(x["known"] == y["known"], x["n"] * (x["n"] - 1) / 2).otherwise(0.0)
        return F.struct(x["known"].bitwiseAND(y["known"]).alias("known"), between.alias("n"))

    met = groups.select("key.same", F.explode(F.flatten(F.transform("parts", lambda x: F.transform("parts", lambda y: pairs(x, y))))).alias("pairs"))
    found = met.groupBy("pairs.known", "same").agg(F.sum("pairs.n").alias("n")).collect()
    agreeing = {(r["known"], r["same"]): r["n"] for r in found}
    # Pairs that agree on a set may agree on more: what does is taken off again.
    exact = {}
    for k in _SUBSETS:
        for s in (s for s in _SUBSETS if s & k == s):
            more = [t for t in _SUBSETS if t & k == t and t & s == s]
            exact[k, s] = max(0.0, sum((-1) ** (t ^ s).bit_count() * agreeing.get((k, t), 0.0) for t in more))
    return exact


def _shares(patterns: dict[tuple[int, int], float]) -> list[float | None]:
    """By column, how many of the pairs that know it agree."""
    shares = []
    for i in range(len(COMPARED)):
        known = {key: n for key, n in patterns.items() if key[0] >> i & 1}
        total = sum(known.values())
        shares.append(sum(n for (_, same), n in known.items() if same >> i & 1) / total if total else None)
    return shares


def learn_match_shares(patterns: dict[tuple[int, int], float], rounds: int = 500) -> list[float]:
    """By column, the share of agreement among pairs that are the same person."""
    shares = _shares(patterns)
    telling = [i for i, share in enumerate(shares) if share is not None and 0 < share <= MOST_BY_CHANCE]
    total = sum(patterns.values())
    match, chance, part = [0.9] * len(COMPARED), shares, 1 / max(2.0, (2 * total) ** 0.5)

    def likelihood(of: list, known: int, same: int) -> float:
        return prod(of[i] if same >> i & 1 else 1 - of[i] for i in telling if known >> i & 1)

    def agreeing(pairs: dict[tuple[int, int], float], i: int) -> tuple[float, float]:
        """Pairs that agree in a column, and pairs that know it."""
        return sum(n for (_, s), n in pairs.items() if s >> i & 1), sum(n for (k, _), n in pairs.items() if k >> i & 1)

    for _ in range(rounds):
        matched = {}
        for (known, same), n in patterns.items():
            yes, no = part * likelihood(match, known, same), (1 - part) * likelihood(chance, known, same)
            matched[known, same] = n * yes / (yes + no) if yes + no else 0.0
        others = {key: n - matched[key] for key, n in patterns.items()}
        # One more pair each way keeps every share between 0 and 1.
        learnt = [(same + 1) / (known + 2) for same, known in (agreeing(matched, i) for i in range(len(COMPARED)))]
        chance = [(same + 1e-9) / (known + 1) for same, known in (agreeing(others, i) for i in range(len(COMPARED)))]
        part = min(max(sum(matched.values()) / total, 1e-300), 0.5) if total else part
        moved, match = max(abs(a - b) for a, b in zip(match, learnt)), learnt
        if moved < 1e-12:
            break
    # The other columns had no say in what matches, so chance pairs that were taken for
    # half a match bring their own agreement along, which is taken off again.
    for i in (i for i, share in enumerate(shares) if share is not None and i not in telling):
        doubt, sure, same = 0.0, 0.0, 0.0
        for (known, agreed), n in patterns.items():
            if n and known >> i & 1:
                belief = matched[known, agreed] / n
                doubt, sure = doubt + n * belief * (1 - belief), sure + n * belief**2
                same += n * belief if agreed >> i & 1 else 0.0
        least = 1 / (sure + 2)
        match[i] = min(max((same - shares[i] * doubt) / sure if sure else 0.5, least), 1 - least)
    return match


def match_weights(persons: DataFrame) -> DataFrame:
    """One row per compared column: how often it agrees by chance and among the same
    persons, and the weights (in bits) that follow for agreement and difference.

    Assumes that the telling columns of different persons agree independently.
    """
    patterns = pair_patterns(compared_values(persons))
    rows = []
    for column, chance, match in zip(COMPARED, _shares(patterns), learn_match_shares(patterns)):
        weighed = chance is not None and 0 < chance < 1
        rows.append((column, chance, match, *((log2(match / chance), log2((1 - match) / (1 - chance))) if weighed else (None, None))))
    return persons.sparkSession.createDataFrame(rows, _SCHEMA)


def reviewed_pair_scores(weights: DataFrame, persons: DataFrame, known_ids: DataFrame, reviews: DataFrame) -> DataFrame:
    """``label`` (the latest verdict) and ``score`` of reviewed pairs of different persons."""
    pair = [blank_to_null(strip_spaces(c)) for c in ("left_id", "right_id")]
    latest = reviews.select(F.least(*pair).alias("left_id"), F.greatest(*pair).alias("right_id"), "same_person", "reviewed_at", "review_id")
    latest = latest.groupBy("left_id", "right_id").agg(F.max_by("same_person", F.struct("reviewed_at", "review_id")).cast("double").alias("label"))
    values = known_ids.select("record_id", "master_id").join(compared_values(persons), "master_id")
    for side in ("left", "right"):
        latest = latest.join(values.select(F.col("record_id").alias(f"{side}_id"), F.struct("master_id", *COMPARED).alias(side)), f"{side}_id")
    score = F.lit(0.0)
    for w in weights.collect():
        agrees = F.col(f"left.{w['column_name']}") == F.col(f"right.{w['column_name']}")
        score += F.coalesce(F.when(agrees, F.lit(w["agree_weight"])).when(~agrees, F.lit(w["differ_weight"])), F.lit(0.0))
    return latest.filter("left.master_id != right.master_id").select("label", score.alias("score"))


def ranking_quality(scores: DataFrame) -> float:
    """The area under the ROC curve of ``score`` against ``label``."""
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scores)
