"""Score texts for toxicity with a classifier that needs no clean examples.

Confirmed toxic texts are compared with unlabelled ones, of which an unknown
part is toxic as well.  The training risk corrects for that part with the
class prior, and is kept from going negative (non-negative positive-unlabelled
learning).  Features are the beginnings of words, so inflected and compound
forms of a word count as the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestguard.llm.token_ids import slices, text_bytes

#: Most texts of either kind that training reads; it takes them by a hash of their id.
TOXIC_SAMPLE, UNLABELLED_SAMPLE = 4000, 8000
#: Most word beginnings that the classifier weighs.
FEATURES = 400
#: Bytes of a word's beginning; a shorter word counts whole.
BEGINNINGS = (4, 5, 6, 8)
#: Occurrences of a feature in one text that add to its score.
COUNTED = 4
#: A feature lies in so many toxic texts and in such a share of them (copies of one text
#: share all their words), and is more frequent there by so many standard deviations.
SEEN, SEEN_SHARE, MARKED = 3, 0.03, 5.0

_LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def word_beginnings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) of the beginnings of all words; a feature holds up to 8 bytes as a number."""
    data, ends = text_bytes(texts)
    letter = _LETTER[data]
    edge = np.flatnonzero(np.diff(letter.astype(np.int8), prepend=0, append=0))
    inner = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(data))]
    inner = inner[letter[inner] & letter[inner - 1]]  # a text that goes on where another ends
    starts, stops = np.sort(np.append(edge[::2], inner)), np.sort(np.append(edge[1::2], inner))
    padded = np.append(_LOWER[data], np.zeros(8, np.uint8))
    features = np.zeros((len(BEGINNINGS), len(starts)), np.uint64)
    value = np.zeros(len(starts), np.uint64)
    for i in range(8):
        value |= np.where(starts + i < stops, padded[starts + i], 0).astype(np.uint64) << np.uint64(8 * i)
        if i + 1 in BEGINNINGS:
            features[BEGINNINGS.index(i + 1)] = value
    owner = np.searchsorted(ends, starts, "right") - 1
    return np.tile(owner, len(BEGINNINGS)), features.reshape(-1).view(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of known word beginnings (in ascending order) and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """A probability for every text; a known beginning counts as often as it occurs, up to COUNTED."""
        total = np.full(len(texts), self.bias)
        if len(self.features):
            owner, found = word_beginnings(texts)
            at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
            hit = self.features[at] == found
            pairs, times = np.unique(owner[hit] * len(self.features) + at[hit], return_counts=True)
            np.add.at(total, pairs // len(self.features),
                      self.weights[pairs % len(self.features)] * np.minimum(times, COUNTED))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_nnpu(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600,
             rate: float = 0.05, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk with the logistic loss.

    The risk is prior * loss(toxic as toxic) + max(0, loss(unlabelled as clean)
    - prior * loss(toxic as clean)).  Where the second part is negative, its
    gradient is reversed, which undoes the overfitting that made it so.  The
    bias is set last, so that the unlabelled texts' mean score is the prior.
    """
    x = [np.column_stack([m, np.ones(len(m))]).astype(np.float32) for m in (toxic, unlabelled)]
    w = np.zeros(x[0].shape[1])
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        t, u = x[0] @ w, x[1] @ w
        p_t, p_u = 1 / (1 + np.exp(-t)), 1 / (1 + np.exp(-u))
        clean_part = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, t).mean()
        clean_gradient = x[1].T @ p_u / len(u) - prior * (x[0].T @ p_t) / len(t)
        gradient = -clean_gradient if clean_part < 0 else clean_gradient - prior * (x[0].T @ (1 - p_t)) / len(t)
        gradient = gradient + decay * np.append(w[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    low, high = -30.0, 30.0
    given = x[1][:, :-1] @ w[:-1]
    for _ in range(50):
        bias = (low + high) / 2
        low, high = (low, bias) if (1 / (1 + np.exp(-given - bias))).mean() > prior else (bias, high)
    return w[:-1], bias


def _beginnings_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        owner, found = word_beginnings(batch["text"])
        own = np.split(found[order := np.argsort(owner, kind="stable")],
                       np.searchsorted(owner[order], np.arange(1, batch.num_rows)))
        yield pa.RecordBatch.from_arrays(
            [batch["toxic"], pa.array(own, pa.list_(pa.int64()))], ["toxic", "features"])


def train(documents: DataFrame, labels: DataFrame, may_learn: Column) -> ToxicityModel:
    """Fit on labels (doc_id, toxic) of rows where ``may_learn`` holds, and on unlabelled documents there.

    Without confirmed toxic texts every score is low.
    """
    known = labels.where(may_learn & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    counts = known.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).first()
    prior = min(max((counts["toxic"] or 0) / max(counts["n"], 1), 0.001), 0.5)
    none = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))
    if not counts["toxic"]:
        return none

    def sample(ids: DataFrame, most: int, toxic: int) -> DataFrame:
        return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id", F.lit(toxic).alias("toxic"))

    chosen = sample(known.where("toxic = 1"), TOXIC_SAMPLE, 1).unionByName(
        sample(documents.where(may_learn).select("doc_id"), UNLABELLED_SAMPLE, 0))
    # At most TOXIC_SAMPLE + UNLABELLED_SAMPLE ids.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    read = texts.mapInArrow(_beginnings_of, "toxic int, features array<bigint>").checkpoint()
    n = {r["toxic"]: r["count"] for r in read.groupBy("toxic").count().collect()}
    if not n.get(1) or not n.get(0):
        return none
    seen = read.select("toxic", F.explode(F.array_distinct("features")).alias("f")).groupBy("f").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("u"))
    expected = (F.col("u") + 0.5) * n[1] / n[0]
    marks = seen.where((F.col("t") >= max(SEEN, SEEN_SHARE * n[1])) & (F.col("t") - expected >= MARKED * F.sqrt(expected)))
    features = np.sort(np.array([r["f"] for r in marks.orderBy(
        F.desc(F.col("t") * F.log(F.col("t") / expected)), "f").limit(FEATURES).collect()], np.int64))
    if not len(features):
        return none
    rows = read.select("toxic", F.filter("features", lambda f: f.isin(features.tolist())).alias("f")).collect()
    table = np.zeros((len(rows), len(features)), np.float32)
    for i, row in enumerate(rows):
        at, times = np.unique(np.searchsorted(features, row["f"]), return_counts=True)
        table[i, at] = np.minimum(times, COUNTED)
    toxic = np.array([r["toxic"] == 1 for r in rows])
    return ToxicityModel(features, *fit_nnpu(table[toxic], table[~toxic], prior))


def with_toxicity(documents: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """Every column of ``documents`` and the score of its text, from 0 to 1.

    Null and empty texts have the score of a text without known words.
    Repeated rows are scored alike.
    """
    schema = documents.select("*", F.lit(0.0).alias(name)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(batch["text"]))],
                                             [*batch.schema.names, name])

    return documents.mapInArrow(score, schema)
