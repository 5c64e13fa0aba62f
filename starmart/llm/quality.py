"""Judging text quality by how well it compresses next to good and to bad examples.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad. A text that shares words and habits with one of them
compresses better with its help; the difference of the two compressed sizes,
divided by the size without a dictionary, says which side the text is on. Half
of the labelled sample builds the dictionaries. The other half calibrates the
difference by logistic regression, which also sees the text's length and how
far it compresses on its own, as both change what a given difference means.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The model is fitted on at most this many texts of each class, of which at most so
# many characters are read, and on the beginnings of half of them for the dictionaries.
SAMPLE_TEXTS = 2_000
SAMPLE_CHARS = 16_384
BEGINNING_BYTES = 2_048
DICTIONARY_BYTES = 256 << 10
LEVEL = 3


class QualityModel(NamedTuple):
    """Dictionaries of good and bad text, and the calibration: weights, means and spreads."""

    good: bytes
    bad: bytes
    calibration: np.ndarray

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is good."""
        if not self.good:
            return np.full(len(texts), 0.5)
        weights, mean, spread = self.calibration
        return _logistic((_features(self.good, self.bad, texts) - mean) / spread @ weights)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _dictionary(texts: list[bytes]) -> bytes:
    texts = [text[:BEGINNING_BYTES] for text in texts]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, texts)) // 4), texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join([*texts, b""])[-DICTIONARY_BYTES:]  # too few examples to choose from


def _features(good: bytes, bad: bytes, texts: list[bytes]) -> np.ndarray:
    options = {"level": LEVEL, "write_content_size": False, "write_dict_id": False}
    compressors = [zstandard.ZstdCompressor(**options)] + [
        zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), **options) for d in (good, bad)]
    sizes = np.array([[len(text) + 1, *(len(c.compress(text)) for c in compressors)] for text in texts], float)
    raw, plain, with_good, with_bad = sizes.reshape(-1, 4).T
    difference = (with_bad - with_good) / plain
    own, length = np.log(plain / raw), np.log(raw)
    return np.stack((np.ones(len(raw)), difference, difference * plain / 100, own, own ** 2,
                     length, length * own, length * difference), axis=1)


def _fit(features: np.ndarray, good: np.ndarray, share_good: float) -> np.ndarray:
    """Ridge logistic regression; rows are weighted so that ``share_good`` of the weight is good."""
    mean, spread = features.mean(axis=0), features.std(axis=0)
    mean[0], spread[spread == 0] = 0, 1
    x = (features - mean) / spread
    weight = np.where(good, share_good / good.mean(), (1 - share_good) / (1 - good.mean()))
    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = _logistic(x @ w)
        slope = x.T @ (weight * (good - p)) - 0.1 * w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
        w += step / max(1.0, np.abs(step).max())
    return np.stack((w, mean, spread))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> QualityModel:
    """Learn from the texts of ``docs`` whose id has a label of 1 (good) or 0 (bad) in ``labels``.

    A fixed pseudo-random sample of at most ``SAMPLE_TEXTS`` of each class is
    used. Labelled ids that are null or have no text are ignored. With fewer than
    two texts of either class nothing can be learned and every score is 0.5.
    """
    known = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("good")
                          ).where("id is not null and good in (0, 1)")
    counts = {row.good: row["count"] for row in known.groupBy("good").count().collect()}
    sample = None
    for good in (0, 1):
        some = known.where(F.col("good") == good).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_TEXTS)
        sample = some if sample is None else sample.unionByName(some)
    texts = (docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
             .join(F.broadcast(sample), "id").where("text is not null")
             .select("id", "good", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
             .orderBy(F.xxhash64("id"), "text").limit(4 * SAMPLE_TEXTS).collect())
    sides = {good: [row.text.encode() for row in texts if row.good == good] for good in (0, 1)}
    if min(map(len, sides.values())) < 2:
        return QualityModel(b"", b"", np.zeros((3, 1)))
    good, bad = (_dictionary(sides[side][::2]) for side in (1, 0))
    held = sides[1][1::2] + sides[0][1::2]
    is_good = np.arange(len(held)) < len(sides[1][1::2])
    return QualityModel(good, bad, _fit(_features(good, bad, held), is_good, counts[1] / sum(counts.values())))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is good; null texts count as empty.

    A column of the name ``score_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.probabilities([bytes(text) for text in texts]))

    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).cast("binary")
    return docs.withColumn(score_col, F.pandas_udf(score, T.DoubleType())(text))
