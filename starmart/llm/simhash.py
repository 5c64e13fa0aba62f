"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

Similar texts get 64-bit fingerprints that differ in few bits. To find all pairs
within a small distance without comparing everything, each fingerprint enters
several tables under a masked copy of itself. The masks come from a code: each
bit has a small non-zero vector, and a mask keeps the bits whose vectors have odd
overlap with its own. The vectors of up to ``radius`` bits never span the whole
space, so some mask leaves all of them out: every pair within the radius meets in
at least one table, and none is lost to chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.session import shared_dir

SEED = 42
# Shingles whose bits are counted at a time, to bound memory on very long texts.
COUNT_AT_ONCE = 1 << 15


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of a text's word shingles, as a signed 64-bit integer."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNT_AT_ONCE):
        part = hashes[i:i + COUNT_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(radius: int) -> list[int]:
    """Masks such that any two 64-bit values within ``radius`` bits agree under one of them."""
    vectors = (1 << (radius + 1)) - 1
    masks = [sum(1 << bit for bit in range(64) if ((bit % vectors + 1) & own).bit_count() % 2)
             for own in range(1, vectors + 1)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _links(found: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Just enough links between values within ``radius`` bits to join all that are connected."""
    links = []
    while len(found) > 1:
        reached, found = [found[0]], found[1:]
        while reached and len(found):
            one = reached.pop()
            near = np.bitwise_count(found ^ one) <= radius
            links += [(int(one), int(other)) for other in found[near]]
            reached += list(found[near])
            found = found[~near]
    return links


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``radius`` bits of each other.

    ``fingerprints`` has one column of distinct 64-bit values. A task holds the
    distinct values of one table entry at a time; those agree in about half of
    all bits, so there are few unless texts are near copies, and near copies
    leave the search as soon as one link reaches them.
    """
    value = F.col(fingerprints.columns[0])
    entries = fingerprints.select(
        value.alias("value"), F.explode(F.array(*[F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(mask)))
                                                  for i, mask in enumerate(covering_masks(radius))])).alias("entry"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        entry, value = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            entry = np.concatenate((entry, batch["entry"].to_numpy()))
            value = np.concatenate((value, batch["value"].to_numpy()))
            cut = int(np.searchsorted(entry, entry[-1]))
            yield grouped(entry[:cut], value[:cut])
            entry, value = entry[cut:], value[cut:]
        yield grouped(entry, value)

    def grouped(entry: np.ndarray, value: np.ndarray) -> pd.DataFrame:
        bounds = np.flatnonzero(np.concatenate(([True], entry[1:] != entry[:-1], [True])))
        links = []
        if not len(entry):
            return pd.DataFrame({"a": entry, "b": value})
        for i in np.flatnonzero(np.diff(bounds) > 1):
            links += _links(value[bounds[i]:bounds[i + 1]], radius)
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    return (entries.repartition("entry").sortWithinPartitions("entry")
            .mapInPandas(link, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                          radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Letters A to Z count as lower case; words are runs of characters other than
    ASCII white space. A text of fewer than ``shingle`` words is one shingle; one
    without words, or null, has fingerprint zero and is linked like any other.
    Returns, per row of ``docs``: the id, ``fingerprint`` (a long) and
    ``component_id``, the smallest id in its group (null if no row there has one).
    """
    shared_dir(docs.sparkSession)

    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(bytes(text), shingle) for text in texts], dtype=np.int64)

    text: Column = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).cast("binary")
    marked = docs.select(F.col(f"`{id_col}`").alias("id"),
                         F.pandas_udf(fingerprint, "long")(text).alias("fingerprint")).checkpoint()
    # One row per fingerprint from here on, however many copies share it.
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("least")).checkpoint()
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    placed = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    return (marked.join(placed.join(least, "component").select("fingerprint", "component_id"), "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))
