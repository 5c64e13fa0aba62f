"""Removing long passages that an earlier document already holds, word by word.

Two copies of a long passage may start anywhere in their documents, so hashing
only every so-many-th window would miss copies that are shifted against each
other. Anchors therefore sit at the positions of a difference cover: modulo 31,
the six offsets below differ by every possible shift, so any two copies of a
passage have an anchor at the same place within their first 31 words. Hashing
a fifth of all windows is enough to find every candidate; around shared anchors
the full windows are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import blocks as B

PERIOD = 31
# Every difference modulo 31 occurs between two of these offsets.
COVER = (0, 1, 3, 8, 12, 18)


class _Words:
    """The words of a block: where they are, whose they are, and their rolling hash."""

    def __init__(self, block: B.Block) -> None:
        self.starts, self.ends = B.word_spans(block.bytes)
        self.doc = np.searchsorted(block.ends, self.starts, "right")
        self.first = np.searchsorted(self.doc, np.arange(len(block.ids) + 1))
        self.hash = B.RollingHash(B.RollingHash(block.bytes).of(self.starts, self.ends))

    def left(self) -> np.ndarray:
        """Words from each word to the end of its document, itself included."""
        return self.first[self.doc + 1] - np.arange(len(self.doc))

    def anchors(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Anchor positions and the hash of the words that follow each."""
        length = window - PERIOD + 1
        at = (np.arange(len(self.doc)) - self.first[self.doc]) % PERIOD
        places = np.flatnonzero(np.isin(at, COVER) & (self.left() >= length))
        return places, self.hash.of(places, places + length)

    def candidates(self, window: int, shared: np.ndarray) -> np.ndarray:
        """Starts of the full windows that hold a shared anchor in their first words."""
        near = np.zeros(len(self.doc) + 1, np.int64)
        np.add.at(near, np.maximum(shared - PERIOD + 1, self.first[self.doc[shared]]), 1)
        np.add.at(near, shared + 1, -1)
        return np.flatnonzero((np.cumsum(near)[:-1] > 0) & (self.left() >= window))


def _earliest(hashes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, the smallest document order of each, and each row's place among them."""
    keys, place = B.distinct(hashes)
    least = np.full(len(keys), B.NO_ID, np.int64)
    np.minimum.at(least, place, order)
    return keys, least, place


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 50) -> DataFrame:
    """Cut out every run of ``window`` words that a document with a smaller id also holds.

    Words are runs of characters other than ASCII white space. Returns, per row
    of ``docs``: the id, ``n_words``, ``n_removed`` and ``kept_text``, the words
    left over joined by single spaces. Passages are judged on the input, so a
    chain of copies leaves only the first. Ids must be integers; rows without an
    id count as later than all others, rows that share an id do not remove each
    other's words. Null and empty texts have no words. Full windows are compared
    by 64-bit hashes: among a billion repeated windows a wrong match is expected
    in about one of forty runs.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    packed = B.text_blocks(docs, id_col, F.col(f"`{text_col}`"))
    buckets = B.bucket_count(packed)

    def ask_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, _ in B.read_blocks(batches):
            words = _Words(block)
            places, hashes = words.anchors(window)
            keys, least, place = _earliest(hashes, block.order[words.doc[places]])
            several = np.zeros(len(keys), np.uint8)
            several[place[block.order[words.doc[places]] != least[place]]] = 1
            yield B.requests(block.number, keys, buckets, several)

    def in_several(group: np.ndarray, groups: int, several: np.ndarray) -> np.ndarray:
        return (np.bincount(group, 1 + several, groups) > 1)[group].astype(np.uint8)

    def repeated_windows(block: B.Block, words: _Words, shared: np.ndarray):
        places, hashes = words.anchors(window)
        at = places[shared[B.distinct(hashes)[1]] > 0]
        starts = words.candidates(window, at)
        return starts, *_earliest(words.hash.of(starts, starts + window), block.order[words.doc[starts]])

    def ask_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, row in B.read_blocks(batches):
            _, keys, least, _ = repeated_windows(block, _Words(block), B.joined(row.anchors, np.uint8))
            yield B.requests(block.number, keys, buckets, least)

    def held_earlier(group: np.ndarray, groups: int, least: np.ndarray) -> np.ndarray:
        first = np.full(groups, B.NO_ID, np.int64)
        np.minimum.at(first, group, least)
        return (first[group] < least).astype(np.uint8)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, row in B.read_blocks(batches):
            words = _Words(block)
            starts, _, least, place = repeated_windows(block, words, B.joined(row.anchors, np.uint8))
            earlier = B.joined(row.windows, np.uint8)
            gone = starts[(earlier[place] > 0) | (block.order[words.doc[starts]] != least[place])]
            cover = np.zeros(len(words.doc) + 1, np.int64)
            cover[gone] += 1
            np.subtract.at(cover, gone + window, 1)
            lost = np.cumsum(cover)[:-1] > 0
            counts = np.diff(words.first)
            removed = np.diff(np.concatenate(([0], np.cumsum(lost)))[words.first])
            kept = []
            for i, text in enumerate(block.texts):
                found = text.split()
                if removed[i]:
                    here = lost[words.first[i]:words.first[i + 1]].tolist()
                    found = [w for w, out in zip(found, here) if not out]
                kept.append(b" ".join(found).decode(errors="replace"))
            yield pd.DataFrame({"id": pd.array(block.ids, "Int64"), "n_words": counts,
                                "n_removed": removed, "kept_text": kept})

    anchors = B.answer(packed.mapInPandas(ask_anchors, B.REQUEST_SCHEMA), np.uint8, in_several).checkpoint()
    near = B.with_replies(packed, anchors=anchors)
    windows = B.answer(near.mapInPandas(ask_windows, B.REQUEST_SCHEMA), np.int64, held_earlier).checkpoint()
    return B.with_replies(packed, anchors=anchors, windows=windows).mapInPandas(
        cut, "id long, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col)
