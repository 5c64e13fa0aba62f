"""Removing every long byte string that occurs more than once, from sorted suffixes.

Sorting all suffixes of a corpus would move each byte hundreds of times, so
only some suffixes are sorted. In every window of the given length the 64-byte
run with the smallest hash marks one suffix; equal windows mark it at the same
place. Suffixes whose first 64 bytes occur once in the corpus cannot belong to
a repeat and are left out. The others travel with the text around them:
sampled splitters cut the range of leading bytes into partitions, each
partition is sorted, and suffixes that start alike are compared window by
window. Equal leading bytes never straddle two partitions, and a group that
straddles two batches of a partition is carried over.

A common line can start millions of suffixes, each with other text around it.
Sorting would gather them all in one partition, so the windows that such leading
bytes mark are compared by their hashes instead, which spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import blocks as B

LEAD = 64
# Leading bytes that more suffixes share are not sorted.
MOST_SORTED = 1_000
# How many suffixes share their leading bytes; 0 stands for a single one.
FEW, MANY = 1, 2
SUFFIX_SCHEMA = "lead binary, around binary, block long, place int, several boolean"


def _marks(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes, the position of its smallest, the first one if tied."""
    count = len(hashes) - width + 1
    if count < 1:
        return np.zeros(0, np.int64)
    padded = np.full(-(-len(hashes) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(hashes)] = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    rows = padded.reshape(-1, width)
    tails = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()[:count]
    heads = np.minimum.accumulate(rows, axis=1).ravel()[width - 1:width - 1 + count]
    return (np.minimum(tails, heads) & np.uint64(0xFFFFFFFF)).astype(np.int64)


class _Suffixes:
    """The marked suffixes of a block and the windows that each stands for."""

    def __init__(self, block: B.Block, window: int) -> None:
        self.rolling = B.RollingHash(block.bytes)
        hashes = self.rolling.windows(LEAD)
        marks = _marks(hashes, window - LEAD + 1)
        valid = np.zeros(len(block.bytes) + 1, np.int64)
        long = block.ends - block.starts >= window
        valid[block.starts[long]] += 1
        valid[block.ends[long] - window + 1] -= 1
        starts = np.flatnonzero(np.cumsum(valid)[:len(marks)] > 0)
        marks = marks[starts]
        # Windows that share a mark follow each other, but not across documents.
        new = np.flatnonzero((np.diff(marks, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
        self.mark = marks[new]
        self.first = starts[new]
        self.count = np.diff(np.append(new, len(starts)))
        # The smallest hashes are all low; mixed again, they spread over all buckets.
        self.keys, self.key = B.distinct(B.mixed(hashes[self.mark]))

    def repeated(self, block: B.Block, shared: np.ndarray, window: int):
        """Suffixes to be sorted: their text, and its place among the distinct ones."""
        found = np.flatnonzero(shared[self.key] == FEW)
        spans = zip(self.first[found].tolist(), (self.first + self.count)[found].tolist())
        texts: dict[bytes, int] = {}
        place = [texts.setdefault(block.raw[a:b + window - 1], len(texts)) for a, b in spans]
        return found, list(texts), np.array(place, np.int64)

    def common(self, shared: np.ndarray, window: int):
        """Starts of the windows marked by common leading bytes, their distinct hashes, and each one's place there."""
        found = np.flatnonzero(shared[self.key] == MANY)
        starts = np.repeat(self.first[found], self.count[found]) + _steps(self.count[found])
        return starts, *B.distinct(self.rolling.of(starts, starts + window))


def _steps(counts: np.ndarray) -> np.ndarray:
    """The numbers from 0 up to each count, one run after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _compare(rows: pd.DataFrame, window: int) -> pd.DataFrame:
    """Per sorted suffix, which of its windows occur in another one too, as packed bits."""
    texts = rows["around"].tolist()
    new = np.array([True, *(a != b for a, b in zip(texts, texts[1:]))])
    number = np.cumsum(new) - 1
    distinct = [t for t, first in zip(texts, new) if first]
    several = np.bincount(number, 1 + rows["several"].to_numpy(np.int64)) > 1
    sizes = np.fromiter(map(len, distinct), np.int64, len(distinct))
    ends = np.cumsum(sizes)
    windows = sizes - window + 1
    owner = np.repeat(np.arange(len(distinct)), windows)
    first = np.cumsum(windows) - windows
    starts = np.arange(len(owner)) - first[owner] + (ends - sizes)[owner]
    hashes = B.RollingHash(np.frombuffer(b"".join(distinct), np.uint8)).of(starts, starts + window)
    place = B.distinct(hashes)[1]
    twice = (np.bincount(place)[place] > 1) | several[owner]
    bits = [np.packbits(x).tobytes() for x in np.split(twice, first[1:])]
    return pd.DataFrame({"block": rows["block"].to_numpy(), "place": rows["place"].to_numpy(),
                         "bits": [bits[i] for i in number]})


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            window: int = 200) -> DataFrame:
    """Cut out every byte covered by a string of ``window`` bytes that starts more than once.

    Texts are compared as UTF-8 bytes; strings never cross documents, but may
    repeat within one and overlap themselves. All occurrences go, the first one
    too. Returns, per row of ``docs``: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (separate stretches cut out) and ``kept``, the bytes left over,
    which need not be valid text where a cut splits a character. Null texts count
    as empty; repeated rows repeat each other. Ids must be integers or null.
    """
    if window < 2 * LEAD:
        raise ValueError(f"window must be at least {2 * LEAD} bytes")
    packed = B.text_blocks(docs, id_col, F.col(f"`{text_col}`"))
    buckets = B.bucket_count(packed)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, _ in B.read_blocks(batches):
            found = _Suffixes(block, window)
            yield B.requests(block.number, found.keys, buckets,
                             np.bincount(found.key, minlength=len(found.keys)).astype(np.uint32))

    def how_many(group: np.ndarray, groups: int, suffixes: np.ndarray) -> np.ndarray:
        total = np.bincount(group, suffixes, groups)
        return np.where(total > MOST_SORTED, MANY, np.where(total > 1, FEW, 0)).astype(np.uint8)[group]

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Requests for the windows under common leading bytes, and one row with the suffixes to be sorted."""
        for block, row in B.read_blocks(batches):
            found, shared = _Suffixes(block, window), B.joined(row.shared, np.uint8)
            _, keys, place = found.common(shared, window)
            several = (np.bincount(place, minlength=len(keys)) > 1).astype(np.uint8)
            yield B.requests(block.number, keys, buckets, several).assign(texts=None, shape=None)
            which, texts, place = found.repeated(block, shared, window)
            if texts:
                one = which[np.unique(place, return_index=True)[1]]
                shape = np.stack((np.fromiter(map(len, texts), np.int64, len(texts)), (found.mark - found.first)[one],
                                  np.bincount(place) > 1))
                yield pd.DataFrame({"bucket": [-1], "block": [block.number], "keys": [None], "vals": [None],
                                    "texts": [zstandard.compress(b"".join(texts), 1)], "shape": [B.pack(shape)]})

    def more_than_once(group: np.ndarray, groups: int, several: np.ndarray) -> np.ndarray:
        return (np.bincount(group, 1 + several, groups) > 1)[group].astype(np.uint8)

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                sizes, leads, several = B.unpack(row.shape, np.int64).reshape(3, -1)
                raw, ends = zstandard.decompress(row.texts), np.cumsum(sizes)
                texts = [raw[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                yield pd.DataFrame({"lead": [t[n:n + LEAD] for t, n in zip(texts, leads.tolist())], "around": texts,
                                    "block": row.block, "place": np.arange(len(texts), dtype=np.int32),
                                    "several": several > 0})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            leads = rows["lead"].tolist()
            cut = len(leads) - 1
            while cut and leads[cut - 1] == leads[-1]:
                cut -= 1
            held = rows.iloc[cut:]
            if cut:
                yield _compare(rows.iloc[:cut], window)
        if held is not None and len(held):
            yield _compare(held, window)

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, row in B.read_blocks(batches):
            found = _Suffixes(block, window)
            shared = B.joined(row.shared, np.uint8)
            starts, _, place = found.common(shared, window)
            gone = [starts[B.joined(row.windows, np.uint8)[place] > 0]]
            which, _, place = found.repeated(block, shared, window)
            if len(which):
                bits = [np.unpackbits(np.frombuffer(x, np.uint8)) for x in row.bits]
                offsets = np.cumsum([0, *map(len, bits)])
                counts = found.count[which]
                step = _steps(counts)
                twice = np.concatenate(bits)[np.repeat(offsets[place], counts) + step] > 0
                again = np.repeat(np.bincount(place)[place] > 1, counts)
                gone.append((np.repeat(found.first[which], counts) + step)[twice | again])
            cover = np.zeros(len(block.bytes) + 1, np.int64)
            for begin in gone:
                cover[begin] += 1
                cover[begin + window] -= 1
            lost = np.cumsum(cover)[:-1] > 0
            total = np.concatenate(([0], np.cumsum(lost)))
            begun = np.concatenate(([0], np.cumsum(np.diff(lost, prepend=False) & lost)))
            removed = total[block.ends] - total[block.starts]
            kept = [text if not n else block.bytes[a:b][~lost[a:b]].tobytes() for text, n, a, b
                    in zip(block.texts, removed, block.starts, block.ends)]
            yield pd.DataFrame({"id": pd.array(block.ids, "Int64"), "n_bytes": block.ends - block.starts,
                                "n_removed": removed, "n_spans": begun[block.ends] - begun[block.starts],
                                "kept": kept})

    shared = B.answer(packed.mapInPandas(ask, B.REQUEST_SCHEMA), np.uint32, how_many).checkpoint()
    found = B.with_replies(packed, shared=shared).mapInPandas(
        split, f"{B.REQUEST_SCHEMA}, texts binary, shape binary").checkpoint()
    windows = B.answer(found.where("bucket >= 0").select("bucket", "block", "keys", "vals"), np.uint8, more_than_once)
    sorted_suffixes = (found.where("bucket < 0").select("block", "texts", "shape").mapInPandas(suffixes, SUFFIX_SCHEMA)
                       .repartitionByRange(buckets, "lead").sortWithinPartitions("lead", "around"))
    bits = (sorted_suffixes.mapInPandas(compare, "block long, place int, bits binary")
            .groupBy("block").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "bits"))),
                                              lambda x: x["bits"]).alias("bits")))
    return B.with_replies(packed, shared=shared, windows=windows).join(bits, "block", "left").mapInPandas(
        cut_out, "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    ).withColumnRenamed("id", id_col)
