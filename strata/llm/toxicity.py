"""A toxicity classifier that doesn't hold mentions of a group against a text.

A logistic regression over the words of a document and their beginnings. For each training
document that names a group of people, a second version names another group instead; the
difference between the two scores is penalised, so that weight settles on what is said and not on
whom it is said of.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.licenses import license_words
from strata.session import read_table

#: Names of groups; the members of a row can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("female", "male"),
    ("gay", "lesbian", "bisexual", "straight"),
    ("transgender", "cisgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("african", "european", "american", "arab", "chinese", "indian", "mexican"),
    ("immigrants", "refugees", "natives"),
    ("disabled", "deaf", "blind"),
    ("old", "young"),
)
#: Labelled documents that the classifier learns from, at most, and words and beginnings it may weigh.
TRAINING_DOCS = 20_000
FEATURES = 2_000
#: Lengths in bytes of the beginnings of words that count as features of their own.
BEGINNINGS = (4, 5, 6)
#: Penalties on weights and on the squared change of the log-odds when groups are swapped.
WEIGHT_PENALTY = 1e-4
SWAP_PENALTY = 1.0
#: Steps of the fit and their size.
STEPS, RATE = 400, 0.1
#: One label in this many is held out, by the checksum of the id.
FOLDS, HELD_OUT = 5, 0

_OTHER = {a.encode(): b.encode() for row in IDENTITY_TERMS for a, b in zip(row, row[1:] + row[:1])}


def features(words: set[bytes]) -> set[bytes]:
    """Different words and their beginnings, which end in an asterisk."""
    return words.union(*({w[:n] + b"*" for w in words if len(w) > n} for n in BEGINNINGS))


def swapped(words: set[bytes]) -> set[bytes] | None:
    """The words with each group named replaced by another, or None where none is."""
    return {_OTHER.get(w, w) for w in words} if words & _OTHER.keys() else None


def fold(id_col: str):
    """The fold of a document: the checksum of its id's digits, modulo ``FOLDS``."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % FOLDS


def _labelled(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(toxic, text)`` of a bounded number of labelled documents outside the held-out fold, drawn by hash.

    Of documents that repeat a labelled id one is taken, so the bound holds for them too."""
    known = (
        labels.select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
        .filter(F.col("toxic").isin(0, 1) & (fold("labelled") != HELD_OUT))
        .groupBy("labelled")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(TRAINING_DOCS)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    found = texts.join(F.broadcast(known), F.col("id") == F.col("labelled"))
    return found.groupBy("labelled", "toxic").agg(F.min("text").alias("text")).select("toxic", "text")


def telling_features(labelled: DataFrame) -> list[bytes]:
    """The features whose share differs most between toxic and other documents, in standard errors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter({b"": 0}), Counter({b"": 0}))
        for batch in batches:
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist()):
                seen[toxic].update(features(set(license_words(text))))
                seen[toxic][b""] += 1  # the number of documents
        for toxic, found in enumerate(seen):
            n = pa.array(found.values(), pa.int64())
            none = pa.array(np.zeros(len(found), np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), *((none, n) if toxic else (n, none))], ["feature", "clean", "toxic"])

    counts = labelled.mapInArrow(count, "feature binary, clean long, toxic long").groupBy("feature")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter("clean + toxic >= 5 OR feature = X''")
    everything = counts.filter("feature = X''").select(F.col("clean").alias("n0"), F.col("toxic").alias("n1"))
    share = (F.col("clean") + F.col("toxic")) / (F.col("n0") + F.col("n1"))
    difference = F.col("toxic") / F.greatest("n1", F.lit(1)) - F.col("clean") / F.greatest("n0", F.lit(1))
    score = F.abs(difference) / F.sqrt(share * (1 - share) + 1e-6)
    top = counts.filter("feature != X''").join(F.broadcast(everything)).orderBy(score.desc(), "feature").limit(FEATURES)
    return [bytes(r.feature) for r in top.select("feature").collect()]


class Examples:
    """Which features each document has, as rows of a sparse matrix of ones."""

    def __init__(self, lists: list[list[int]], n_features: int):
        self.columns = np.array([c for x in lists for c in x], np.int64)
        self.rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
        self.shape = len(lists), n_features

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.shape[0])

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], self.shape[1])


def fit(own: list[list[int]], other: list[list[int] | None], toxic: np.ndarray, n_features: int, swap_penalty: float = SWAP_PENALTY):
    """Weights and intercept that minimise the logistic loss, the weights' size and the swaps' effect."""
    x = Examples(own, n_features)
    pairs = [i for i, o in enumerate(other) if o is not None]
    before, after = Examples([own[i] for i in pairs], n_features), Examples([other[i] for i in pairs], n_features)
    w, mean, square = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, STEPS + 1):
        error = 1 / (1 + np.exp(-(x.times(w[:-1]) + w[-1]))) - toxic
        slope = np.append(x.transposed_times(error), error.sum()) / len(toxic)
        slope[:-1] += WEIGHT_PENALTY * w[:-1]
        if pairs:
            change = 2 * swap_penalty * (before.times(w[:-1]) - after.times(w[:-1])) / len(pairs)
            slope[:-1] += before.transposed_times(change) - after.transposed_times(change)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w[:-1], w[-1]


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[dict[bytes, float], float]:
    """Weight of each feature, and the intercept, from a bounded sample of the labelled documents."""
    labelled = _labelled(docs, labels, id_col, text_col)
    chosen = {f: i for i, f in enumerate(dict.fromkeys([*telling_features(labelled), *sorted(features(set(_OTHER)))]))}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = lambda words: None if words is None else sorted(chosen[f] for f in features(words) & chosen.keys())
        for batch in batches:
            words = [set(license_words(t)) for t in batch["text"].to_pylist()]
            own, other = (pa.array([ids(f(w)) for w in words], pa.list_(pa.int32())) for f in (set, swapped))
            yield pa.RecordBatch.from_arrays([batch["toxic"], own, other], ["toxic", "own", "other"])

    rows = labelled.mapInArrow(encode, "toxic int, own array<int>, other array<int>").toArrow()
    if not rows.num_rows:
        return {}, float("-inf")
    weights, intercept = fit(rows["own"].to_pylist(), rows["other"].to_pylist(), rows["toxic"].to_numpy(), len(chosen))
    return {f: float(weights[i]) for f, i in chosen.items() if weights[i]}, float(intercept)


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document with the probability that it is toxic.

    Only the text counts. Labels of the held-out fold aren't learned from; ids labelled twice count
    as toxic if either label says so. A null or empty text scores as one without any telling word.
    Without labels every score is 0. Rows that repeat an id are scored each.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``.
    """
    weights, intercept = train(docs, labels, id_col, text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = np.array([sum(map(weights.__getitem__, features(set(license_words(t))) & weights.keys())) for t in batch["text"].to_pylist()])
            chance = 1 / (1 + np.exp(-np.clip(odds.astype(float) + intercept, -700, 700)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(chance)], ["doc_id", "held_out", "score"])

    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), (fold(id_col) == HELD_OUT).alias("held_out"), F.col(text_col).cast("binary").alias("text")
    )
    scored = texts.mapInArrow(score, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from ``labels``."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
