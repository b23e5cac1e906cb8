"""A text quality classifier that is a sum of lookup tables.

The score of a text is a sum of one number per feature and one per chosen pair of
features, looked up by the bins that its values fall in. The tables are learnt by
cyclic boosting: feature after feature, a shallow tree on that feature alone is
fitted to the remaining error and a small part of it added to the feature's table;
then the same with trees that cut each of two features once. Scoring is a few
vectorised lookups, and every table can be read as a curve.

Most features describe the surface of a text. One describes its wording: how much more
often its words occur in good documents than in bad ones, by the labelled sample.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType

from mergeline.session import write_and_reread

FEATURES = (
    "bytes", "words", "word_length", "distinct_words", "lines", "distinct_lines", "upper", "digits",
    "symbols", "exclamations", "bars", "stops", "commas", "not_ascii", "wording",
)
_SYMBOLS = b"#*$%&<>"
#: Words are told apart by a hash of this many values.
_SLOTS = 1 << 16


def word_slots(text: str | None) -> list[int]:
    """Hashes of the distinct words of a text in lower case."""
    return list({zlib.crc32(word) % _SLOTS for word in set((text or "").encode("utf-8", "replace").lower().split())})


def word_weights(good: np.ndarray, bad: np.ndarray, n_good: int, n_bad: int, prior: float = 2.0) -> np.ndarray:
    """How much more often each word occurs in good documents than in bad ones, as
    logarithms; 0 for words that occur in neither, or with labels of one kind only."""
    if not n_good or not n_bad:
        return np.zeros(len(good))
    share = n_good / (n_good + n_bad)
    return np.log((good + prior * share) / (bad + prior * (1 - share)) * (n_bad / n_good))


def surface_features(text: str | None) -> list[float]:
    """:data:`FEATURES` of a whole text but for its wording: logarithms of sizes, and
    shares of bytes, words or lines. A null text counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    n = len(data) or 1
    words, lines = data.split(), data.split(b"\n")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = lambda chars: float(counts[list(chars)].sum()) / n
    return [
        float(np.log1p(len(data))), float(np.log1p(len(words))), n / (len(words) or 1), len(set(words)) / (len(words) or 1),
        float(np.log1p(len(lines))), len(set(lines)) / len(lines), share(range(65, 91)), share(range(48, 58)),
        share(_SYMBOLS), share(b"!"), share(b"|"), share(b"."), share(b","), share(range(128, 256)),
    ]


@F.pandas_udf(ArrayType(IntegerType()))
def _word_slots(texts: pd.Series) -> pd.Series:
    return texts.map(word_slots)


def _half(text: Column) -> Column:
    """Which half of the sample a text belongs to; equal texts are in the same."""
    return F.coalesce(F.pmod(F.xxhash64(text), F.lit(2)), F.lit(0)).cast("int")


def _learn_words(texts: DataFrame) -> np.ndarray:
    """The weights of words by either half of the labelled ``texts`` (``text``, ``y``).

    What reaches the driver is one row per half and word hash at most.
    """
    half = _half(F.col("text")).alias("half")
    # Hash -1 counts the documents themselves.
    slots = F.explode(F.concat(_word_slots("text"), F.array(F.lit(-1)))).alias("slot")
    counts = texts.select(half, "y", slots).groupBy("half", "slot").agg(F.sum("y").alias("good"), F.sum(1 - F.col("y")).alias("bad"))
    table = np.zeros((2, 2, _SLOTS + 1))
    for row in counts.collect():
        table[row["half"], :, row["slot"]] = row["good"], row["bad"]
    return np.stack([word_weights(*seen[:, :-1], *seen[:, -1]) for seen in table]).astype(np.float32)


@dataclass(frozen=True)
class Boosting:
    """``sample_rows`` is about how many labelled rows the tables are learnt from, at most."""

    sample_rows: int = 20_000
    bins: int = 32
    pair_bins: int = 8
    pairs: int = 8
    rounds: int = 150
    rate: float = 0.15
    penalty: float = 2.0


@dataclass
class AdditiveModel:
    """``edges`` and ``tables`` by feature; ``pairs`` maps two features to a table
    over their coarser bins."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        for f, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[f], x[:, f], "right")]
        coarse = [np.searchsorted(e, x[:, f], "right") for f, e in enumerate(self.pair_edges)]
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


def _step(gradient: np.ndarray, weight: np.ndarray, penalty: float, depth: int = 2) -> np.ndarray:
    """A tree of up to ``depth`` levels over one feature's bins, as a value per bin."""
    best, cut = gradient.sum() ** 2 / (weight.sum() + penalty), 0
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gains = g**2 / (w + penalty) + (gradient.sum() - g) ** 2 / (weight.sum() - w + penalty)
        if gains.max() > best + 1e-9:
            cut = int(gains.argmax()) + 1
    if not cut:
        return np.full(len(gradient), gradient.sum() / (weight.sum() + penalty))
    return np.concatenate([_step(gradient[s], weight[s], penalty, depth - 1) for s in (slice(cut), slice(cut, None))])


def _pair_step(gradient: np.ndarray, weight: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """The best cut of both features into four quarters: its gain and values."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    quarters = lambda t: np.stack([t, t[:, -1:] - t, t[-1:] - t, t[-1, -1] - t[:, -1:] - t[-1:] + t])
    qg, qw = quarters(g), np.maximum(quarters(w), 0)
    gains = (qg**2 / (qw + penalty)).sum(0)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    values = (qg / (qw + penalty))[:, i, j]
    later = np.add.outer(2 * (np.arange(len(g)) > i), np.arange(g.shape[1]) > j)
    return float(gains[i, j]), values[later]


def fit(x: np.ndarray, y: np.ndarray, how: Boosting = Boosting()) -> AdditiveModel:
    """Learn the tables; with one kind of label only, all rows score alike."""
    mean = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(float(np.log(mean / (1 - mean))))
    if len(np.unique(y)) < 2:
        return model
    features = range(x.shape[1])
    model.edges = [_edges(x[:, f], how.bins) for f in features]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    binned = [np.searchsorted(model.edges[f], x[:, f], "right") for f in features]
    total = np.full(len(y), model.base)

    def error() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(how.rounds):
        for f in features:
            gradient, weight = error()
            n = len(model.tables[f])
            step = how.rate * _step(np.bincount(binned[f], gradient, n), np.bincount(binned[f], weight, n), how.penalty)
            model.tables[f] += step
            total += step[binned[f]]

    model.pair_edges = [_edges(x[:, f], how.pair_bins) for f in features]
    coarse = [np.searchsorted(model.pair_edges[f], x[:, f], "right") for f in features]

    def fitted(a: int, b: int) -> tuple[float, np.ndarray]:
        shape = len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1
        cells, (gradient, weight) = coarse[a] * shape[1] + coarse[b], error()
        sums = [np.bincount(cells, v, shape[0] * shape[1]).reshape(shape) for v in (gradient, weight)]
        return _pair_step(*sums, how.penalty)

    gains = {pair: fitted(*pair)[0] for pair in combinations(features, 2)}
    for pair in sorted(gains, key=gains.get, reverse=True)[: how.pairs]:
        model.pairs[pair] = 0.0
    for _ in range(how.rounds // 3):
        for a, b in model.pairs:
            step = how.rate * fitted(a, b)[1]
            model.pairs[a, b] = model.pairs[a, b] + step
            total += step[coarse[a], coarse[b]]
    return model


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from learning; never for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, how: Boosting = Boosting(), *, id_col: str = "doc_id", text_col: str = "text", whole: bool = False) -> DataFrame:
    """Score all documents with a model learnt from ``labels`` (``id_col``, ``quality``).

    The model sees the text alone, and only labelled documents that are not held
    out: all of them, or a share drawn by hash that gives about ``sample_rows``.
    Returns ``id_col``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5
    on), and with ``whole`` the input row as the struct ``document``. One row per input
    row; null and empty texts are scored alike. Without any label the score is 0.5.
    """
    text = F.col(text_col).cast("string")
    known = labels.filter(F.col("quality").isNotNull()).select(F.col(id_col).alias("id"), F.col("quality").cast("double").alias("y"))
    known = known.filter(~held_out("id"))
    # The share is settled by counting, so the driver gets the sample and nothing more.
    share = min(1.0, how.sample_rows / max(1, known.count()))
    drawn = write_and_reread(known.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 32)) < int(share * (1 << 32))), "drawn-labels")
    weights = _learn_words(docs.select(F.col(id_col).alias("id"), text.alias("text")).join(drawn, "id"))

    @F.pandas_udf(ArrayType(FloatType()))
    def features(texts: pd.Series) -> pd.Series:
        """Surface features, then the mean weight of the words by either half."""

        def of(text: str | None) -> list[float]:
            slots = word_slots(text)
            return surface_features(text) + (weights[:, slots].mean(1).tolist() if slots else [0.0, 0.0])

        return texts.map(of)

    measured = write_and_reread(
        docs.select(
            F.col(id_col).alias("id"), held_out(id_col).alias("held_out"), _half(text).alias("half"), features(text).alias("features"),
            *([F.struct("*").alias("document")] if whole else []),
        ),
        "features",
    )
    sample = measured.filter(~F.col("held_out")).select("id", "half", "features").join(drawn, "id").collect()
    sample.sort(key=lambda r: (r["id"], r["y"], r["features"]))
    x = np.array([r["features"] for r in sample], float).reshape(-1, len(FEATURES) + 1)
    # Texts that words were learnt from are judged by the words of the other half.
    wording = np.where([r["half"] == 0 for r in sample], x[:, -1], x[:, -2])
    model = fit(np.column_stack([x[:, :-2], wording]), np.array([r["y"] for r in sample]), how)

    @F.pandas_udf("double")
    def score(measures: pd.Series) -> pd.Series:
        if not len(measures):
            return pd.Series([], dtype=float)
        x = np.stack(measures.to_numpy()).astype(float)
        return pd.Series(model.score(np.column_stack([x[:, :-2], x[:, -2:].mean(1)])))

    return measured.select(F.col("id").alias(id_col), "held_out", score("features").alias("score"), *(["document"] if whole else [])).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
