"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Labels say which texts are toxic; nothing says that the rest is clean. The classifier therefore
minimises the non-negative positive-unlabelled risk: the loss of toxic texts as toxic, weighted by
the class prior, plus the loss of unlabelled texts as clean, less the share of it that the toxic
texts among them cause. That difference can't be negative in truth, so when an estimate falls
below zero, a step undoes it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType
from xxhash import xxh64_intdigest

from innkeep.llm.words import words_of
from innkeep.session import checkpoint_root

MARKS = b".,;:!?|\"'()[]{}<>*_-"
PREFIXES = (3, 4, 5)
THRESHOLD = 0.3


def features_of(word: bytes) -> list[int]:
    """Hashes of the word without the marks around it, and of how it begins."""
    word = word.strip(MARKS)
    own = [b"=" + word, *(word[:n] for n in PREFIXES if len(word) >= n)] if word else []
    return [xxh64_intdigest(feature) >> 1 for feature in own]  # fits a BIGINT


@dataclass
class Classifier:
    """Adds the weights of the features that a text has, each once."""

    weights: dict[int, float]
    bias: float
    known: dict[bytes, tuple] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        if len(self.known) > 300_000:
            self.known.clear()
        found: set[int] = set()
        for word in set(words_of(text)):
            own = self.known.get(word)
            if own is None:
                own = self.known[word] = tuple(f for f in features_of(word) if f in self.weights)
            if own:
                found.update(own)
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[f] for f in found), -30, 30))))


def fit(p: np.ndarray, u: np.ndarray, prior: float, steps: int = 2000, seed: int = 0) -> np.ndarray:
    """Weights of least non-negative positive-unlabelled risk, by Adam on batches.

    ``p`` and ``u`` have a row of features for each toxic and each unlabelled text.
    """
    rng, w = np.random.default_rng(seed), np.zeros(p.shape[1])
    w[-1] = np.log(prior / (1 - prior))  # the last feature is always 1
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        bp, bu = p[rng.integers(0, len(p), 512)], u[rng.integers(0, len(u), 2048)]
        fp, fu = bp @ w, bu @ w
        # Logistic loss: of a toxic text as clean log(1 + e^f), as toxic log(1 + e^-f).
        clean_risk = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        as_clean = _sigmoid(fu) @ bu / len(bu) - prior * _sigmoid(fp) @ bp / len(bp)
        gradient = -as_clean if clean_risk < 0 else as_clean - prior * _sigmoid(-fp) @ bp / len(bp)
        gradient = gradient + 1e-4 * np.append(w[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(
    docs: DataFrame, labels: DataFrame, most_toxic: int = 4000, most_unlabelled: int = 8000, most_features: int = 1000,
    rare: float = 0.05,
) -> Classifier:
    """A classifier from the documents that ``labels`` (doc_id, toxic) names.

    It is fitted on a bounded sample, in the order of a hash of doc_id: up to ``most_toxic``
    documents marked 1, and up to ``most_unlabelled`` whose marks are hidden. These come from the
    marked documents, as the class prior does: it is the share of 1 among all marks. Where marks
    only confirm toxic texts, they come from all documents, and the prior is ``rare``. Each text is
    described by up to ``most_features`` features. Rows with a null doc_id, mark or text are left
    out. Without toxic examples every text scores about 0.
    """
    checkpoint_root(docs.sparkSession)
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    marked = texts.join(labels, "doc_id")
    prior, others = (rare, texts) if prior == 1 else (prior, marked)

    def sample(rows: DataFrame, most: int) -> DataFrame:
        chosen = rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        return rows.join(chosen, "doc_id", "left_semi").select(_features("text").alias("features")).checkpoint()

    toxic, unlabelled = sample(marked.where("toxic = 1"), most_toxic), sample(others, most_unlabelled)
    names = clearest_features(toxic, unlabelled, most_features)
    if not names:
        return Classifier({}, -30.0)
    place = {name: i for i, name in enumerate(names)}

    def matrix(texts: DataFrame) -> np.ndarray:
        own = texts.select(F.array_intersect("features", F.lit(names)).alias("own")).collect()
        out = np.zeros((len(own), len(names) + 1), np.float32)
        out[:, -1] = 1
        for row, (found,) in enumerate(own):
            out[row, [place[f] for f in found]] = 1
        return out

    weights = fit(matrix(toxic), matrix(unlabelled), prior)
    return Classifier({name: float(weights[i]) for name, i in place.items()}, float(weights[-1]))


def clearest_features(toxic: DataFrame, unlabelled: DataFrame, most: int) -> list[int]:
    """The features that set toxic texts apart most clearly: in at least three of them, at over
    four times the share among unlabelled texts, and by the most standard errors."""

    def counted(texts: DataFrame, name: str) -> DataFrame:
        return texts.select(F.explode("features").alias("feature")).groupBy("feature").agg(F.count("*").alias(name))

    n_toxic, n_all = toxic.count(), unlabelled.count()
    share = (F.coalesce("in_all", F.lit(0)) + 1) / (n_all + 1)
    rows = counted(toxic, "in_toxic").where("in_toxic >= 3").join(counted(unlabelled, "in_all"), "feature", "left")
    rows = rows.select("feature", (F.col("in_toxic") / F.lit(max(1, n_toxic))).alias("own"), share.alias("share")).where("own > 4 * share")
    clear = rows.orderBy(((F.col("own") - F.col("share")) / F.sqrt("share")).desc(), "feature").limit(most)
    return [row.feature for row in clear.collect()]


@F.arrow_udf(ArrayType(LongType()))
def _features(texts: pa.Array) -> pa.Array:
    kind, parts = pa.list_(pa.int64()), []
    for start in range(0, len(texts), 100):  # Python objects for a few texts at a time
        part = texts[start : start + 100]
        parts.append(pa.array([list({f for word in set(words_of(text.as_py())) for f in features_of(word)}) for text in part], kind))
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def score(classifier: Classifier, text: str | Column = "text") -> Column:
    """How likely a text is toxic, from 0 to 1. Null and empty texts get the score of no features."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array((classifier.score(text.as_py()) for text in texts), pa.float64())

    return scored(text)
