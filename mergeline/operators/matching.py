"""Finding persons who may be the same human, and scoring candidate pairs.

Candidates are blocked on (birth name, birth date, first given name): only
persons sharing all three are compared. :func:`duplicate_candidates` lists every
pair of a block; :func:`duplicate_groups` has one row per person and so stays linear
when a default name or placeholder date gathers many persons in one block.

Scoring learns a logistic regression (Spark MLlib) from reviewed pairs, on
features that compare the two ids' cleansed patient records.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeline.functions.text import blank_to_null, strip_spaces
from mergeline.operators.components import component_labels
from mergeline.operators.identity import IDENTITY_COLUMNS, survivor_order
from mergeline.operators.ranking import first_per_group
from mergeline.session import write_and_reread

BLOCK = ("birth_name", "birth_date", "first_given")


def _ordered_pair(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("left_id"), F.greatest(a, b).alias("right_id")]


def _blocked(persons: DataFrame) -> DataFrame:
    """Persons whose block columns are all known."""
    keyed = persons.select("master_id", "birth_name", "birth_date", F.get("given_names", 0).alias("first_given"))
    return keyed.dropna(subset=list(BLOCK))


def duplicate_candidates(persons: DataFrame) -> DataFrame:
    """Unordered pairs of distinct persons with equal, non-null birth name,
    birth date and first given name; ``left_id`` < ``right_id``."""
    keyed = _blocked(persons)
    left = keyed.withColumnRenamed("master_id", "left_id")
    right = keyed.withColumnRenamed("master_id", "right_id")
    return left.join(right, list(BLOCK)).filter("left_id < right_id").select("left_id", "right_id")


def duplicate_groups(persons: DataFrame) -> DataFrame:
    """Every person of a block of two or more: ``master_id``, ``group_id`` (the
    block's smallest id) and ``group_size``."""
    keyed = _blocked(persons)
    blocks = keyed.groupBy(*BLOCK).agg(F.min("master_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return keyed.join(blocks.filter("group_size > 1"), list(BLOCK)).select("master_id", "group_id", "group_size")


def hidden_objections(persons: DataFrame, latest: DataFrame) -> DataFrame:
    """Persons who count as free for research although a likely second registration
    objects: ``master_id``, ``twin_id``, ``opted_out`` (false or null) and ``objected_on``.

    Only those who object are compared with those who do not, so no other pairs are formed.
    """
    answered = _blocked(persons).join(latest.select("master_id", "opted_out", "collected_on"), "master_id", "left")
    objecting = answered.filter("opted_out").select(*BLOCK, F.col("master_id").alias("twin_id"), F.col("collected_on").alias("objected_on"))
    free = answered.filter("opted_out is null or not opted_out").select(*BLOCK, "master_id", "opted_out")
    return free.join(objecting, list(BLOCK)).select("master_id", "twin_id", "opted_out", "objected_on")


# Features of a pair of patient profiles, each in [0, 1] or an indicator.
FEATURES = (
    "no_left", "no_right", "same_birth_name", "same_birth_date", "same_first_given",
    "same_gender", "birth_name_similarity", "given_overlap", "same_usual_name", "same_birth_year",
)


def patient_profiles(clean_patients: DataFrame) -> DataFrame:
    """One cleansed record per id (the first in identity order)."""
    return first_per_group(
        clean_patients.filter(F.col("record_id").isNotNull()),
        ["record_id"],
        survivor_order(),
        list(IDENTITY_COLUMNS),
    )


def pair_features(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """``pairs`` (left_id, right_id, ...) with the FEATURES columns added."""
    def side(prefix: str) -> DataFrame:
        return profiles.select(
            F.col("record_id").alias(f"{prefix}_id"),
            F.lit(True).alias(f"{prefix}_present"),
            *[F.col(c).alias(f"{prefix}_{c}") for c in IDENTITY_COLUMNS],
        )

    j = pairs.join(side("left"), "left_id", "left").join(side("right"), "right_id", "left")

    def same(c: str) -> Column:
        return F.coalesce((F.col(f"left_{c}") == F.col(f"right_{c}")).cast("double"), F.lit(0.0))

    ln, rn = F.col("left_birth_name"), F.col("right_birth_name")
    longest = F.greatest(F.length(ln), F.length(rn))
    name_sim = F.coalesce(1.0 - F.levenshtein(ln, rn) / F.when(longest > 0, longest), F.lit(0.0))
    lg, rg = F.col("left_given_names"), F.col("right_given_names")
    union_size = F.size(F.array_union(lg, rg))
    overlap = F.coalesce(F.size(F.array_intersect(lg, rg)) / F.when(union_size > 0, union_size), F.lit(0.0))
    return j.select(
        *pairs.columns,
        F.col("left_present").isNull().cast("double").alias("no_left"),
        F.col("right_present").isNull().cast("double").alias("no_right"),
        same("birth_name").alias("same_birth_name"),
        same("birth_date").alias("same_birth_date"),
        F.coalesce((F.get(lg, 0) == F.get(rg, 0)).cast("double"), F.lit(0.0)).alias("same_first_given"),
        same("gender").alias("same_gender"),
        name_sim.cast("double").alias("birth_name_similarity"),
        overlap.cast("double").alias("given_overlap"),
        same("usual_name").alias("same_usual_name"),
        F.coalesce((F.year("left_birth_date") == F.year("right_birth_date")).cast("double"), F.lit(0.0)).alias("same_birth_year"),
    )


def reviewed_pairs(reviews: DataFrame) -> DataFrame:
    """Reviewed pairs as ``(left_id, right_id, label, review_id)``, ids stripped
    and ordered."""
    left = blank_to_null(strip_spaces("left_id"))
    right = blank_to_null(strip_spaces("right_id"))
    return reviews.select(
        *_ordered_pair(left, right),
        F.col("same_person").cast("double").alias("label"),
        "review_id",
    ).filter(F.col("left_id").isNotNull() & F.col("right_id").isNotNull())


def confirmed_groups(reviews: DataFrame, known_ids: DataFrame) -> DataFrame:
    """``(master_id, group_id)`` of persons whom reviewers confirmed to be one human.

    The latest verdict on a pair of ids counts. ``known_ids`` maps every
    ``record_id`` to its person's ``master_id``. Persons linked directly or through
    others form one group, named after its smallest id.
    """
    pairs = reviews.select(*_ordered_pair(blank_to_null(strip_spaces("left_id")), blank_to_null(strip_spaces("right_id"))), "same_person", "reviewed_at", "review_id")
    latest = pairs.groupBy("left_id", "right_id").agg(F.max_by("same_person", F.struct("reviewed_at", "review_id")).alias("same_person"))
    person = lambda side: known_ids.select(F.col("record_id").alias(f"{side}_id"), F.col("master_id").alias(f"{side}_person"))
    linked = latest.filter("same_person").join(person("left"), "left_id").join(person("right"), "right_id")
    groups = component_labels(linked, "left_person", "right_person")
    return groups.select(F.col("node").alias("master_id"), F.col("label").alias("group_id"))


def is_holdout(review_id: Column | str, seed: int = 7) -> Column:
    """A fixed fifth of reviews, chosen by hash, kept out of training."""
    col = F.col(review_id) if isinstance(review_id, str) else review_id
    return F.pmod(F.xxhash64(col, F.lit(seed)), F.lit(5)) == 0


def train_match_model(labelled_features: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on FEATURES against ``label``."""
    rows = labelled_features.select(array_to_vector(F.array(*FEATURES)).alias("features"), "label")
    return LogisticRegression(maxIter=50, regParam=0.001).fit(rows)


def positive_probability(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """``features`` with ``score`` = modelled probability of the same person."""
    weighed = [F.lit(float(w)) * F.col(c) for w, c in zip(model.coefficients, FEATURES)]
    return features.withColumn("score", 1 / (1 + F.exp(-sum(weighed, F.lit(float(model.intercept))))))


def match_scores(
    clean_patients: DataFrame,
    persons: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Score every candidate pair and every reviewed pair.

    The model is trained on the reviewed pairs outside the hold-out fifth.
    Pairs whose ids have no patient row are scored from the missing-record
    indicators.

    Every pair is compared once: its features are written to the shared work folder,
    from which the model both learns and scores.
    """
    reviewed = reviewed_pairs(reviews)
    pairs = duplicate_candidates(persons).unionByName(reviewed.select("left_id", "right_id")).distinct()
    ids = pairs.select(F.explode(F.array("left_id", "right_id")).alias("record_id")).distinct()
    profiles = patient_profiles(clean_patients.join(ids, "record_id", "left_semi"))
    features = write_and_reread(pair_features(pairs, profiles), "pair-features")
    labelled = reviewed.filter(~is_holdout("review_id")).join(features, ["left_id", "right_id"])
    return positive_probability(train_match_model(labelled), features).select("left_id", "right_id", "score")
