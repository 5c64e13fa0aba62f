"""Packed text blocks, and counting keys across all blocks of a corpus.

Operators that compare every text with all others work on blocks: rows that
each hold a few megabytes of consecutive documents. A block computes 64-bit
keys of its content (of windows, word pairs and so on) with numpy, reports
each distinct key once, and gets one small answer per key back, such as
whether the key also occurs elsewhere. A key that fills a third of the corpus
therefore costs one entry per block, and keys spread evenly over tasks
because they are hashes.

Blocks are checkpointed in the session's shared folder, so block numbers and
the order of keys stay the same when a lost task is run again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import shared_dir

# Text bytes per block; a longer document makes a block of its own.
BLOCK_BYTES = 4 << 20
# Text bytes whose keys one task compares.
BUCKET_BYTES = 8 << 20
# A document without an id counts as later than every other one.
NO_ID = np.iinfo(np.int64).max

BLOCK_SCHEMA = "block long, ids array<long>, marks binary, lengths binary, size long, body binary"
REQUEST_SCHEMA = "bucket int, block long, keys binary, vals binary"
# held and total: once per bucket, the keys with a value other than 0, and the sum of all values.
REPLY_SCHEMA = "bucket int, block long, reply binary, held long, total long"

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def unpack(data: bytes, dtype) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype)


def pack_bytewise(values: np.ndarray) -> bytes:
    """Values byte by byte, lowest first: the high bytes of mostly small numbers take no room."""
    return pack(values.view(np.uint8).reshape(-1, values.itemsize).T)


def unpack_bytewise(data: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(unpack(data, np.uint8).reshape(size, -1).T).view(dtype).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the bytes of their differences, most of whose high bytes are zero."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return pack(steps.view(np.uint8).reshape(-1, 8).T)


def unpack_keys(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(unpack(data, np.uint8).reshape(8, -1).T).view(np.uint64)
    return np.cumsum(steps.ravel(), dtype=np.uint64)


def text_blocks(docs: DataFrame, id_col: str, text: Column, mark: Column | None = None) -> DataFrame:
    """The documents as checkpointed blocks, each with a mark; null texts count as empty."""
    shared_dir(docs.sparkSession)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 32
        made, size, ids, marks, texts = 0, 0, [], [], []

        def block() -> pd.DataFrame:
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            return pd.DataFrame({"block": [first + made], "ids": [ids],
                                 "marks": [pack(np.array(marks, np.uint8))], "lengths": [pack(lengths)],
                                 "size": [size], "body": [zstandard.compress(b"".join(texts), 3)]})

        for batch in batches:
            for key, value, mark in zip(batch["id"], batch["text"], batch["mark"]):
                raw = bytes(value)
                if size and size + len(raw) > BLOCK_BYTES:
                    yield block()
                    made, size, ids, marks, texts = made + 1, 0, [], [], []
                size += len(raw)
                ids.append(None if pd.isna(key) else int(key))
                marks.append(mark)
                texts.append(raw)
        if texts:
            yield block()

    rows = docs.select(F.col(f"`{id_col}`").cast("long").cast("string").alias("id"),
                       F.coalesce(text.cast("string"), F.lit("")).cast("binary").alias("text"),
                       F.coalesce(F.lit(False) if mark is None else mark, F.lit(False)).alias("mark"))
    return rows.mapInPandas(fill, BLOCK_SCHEMA).checkpoint()


class Block:
    """One unpacked block: its bytes, with a line feed after each document."""

    def __init__(self, row) -> None:
        self.number = row.block
        self.ids = list(row.ids)
        self.order = np.array([NO_ID if x is None or x != x else int(x) for x in self.ids], np.int64)
        self.marks = unpack(row.marks, np.uint8) > 0
        lengths = unpack(row.lengths, np.int64)
        raw = zstandard.decompress(row.body) if row.size else b""
        ends = np.cumsum(lengths)
        self.texts = [raw[e - n:e] for e, n in zip(ends.tolist(), lengths.tolist())]
        self.raw = b"\n".join([*self.texts, b""])
        self.bytes = np.frombuffer(self.raw, np.uint8)
        self.ends = ends + np.arange(len(ends))
        self.starts = self.ends - lengths


def read_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[Block, object]]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            yield Block(row), row


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    keys = keys ^ (keys >> np.uint64(33))
    keys *= np.uint64(0xFF51AFD7ED558CCD)
    keys ^= keys >> np.uint64(33)
    keys *= np.uint64(0xC4CEB9FE1A85EC53)
    keys ^= keys >> np.uint64(33)
    return keys


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys, and the place of each given key among them."""
    codes, found = pd.factorize(keys)
    order = np.argsort(found)
    place = np.empty(len(found), np.int64)
    place[order] = np.arange(len(found))
    return found[order], place[codes]


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


class RollingHash:
    """Hashes of any run of a sequence from one pass over it; equal runs hash alike."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray) -> None:
        n = len(values) + 1
        if len(RollingHash._powers) < n:
            for name, base in (("_powers", _MULTIPLIER), ("_inverses", _INVERSE)):
                factors = np.full(n, base, np.uint64)
                factors[0] = 1
                setattr(RollingHash, name, np.multiply.accumulate(factors))
        terms = _BYTE_VALUES[values] if values.dtype == np.uint8 else values.astype(np.uint64)
        terms *= self._powers[:n - 1]
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(terms, out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self._inverses[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every run of the given length, by its start."""
        count = max(0, len(self.sums) - length)
        return mixed((self.sums[length:length + count] - self.sums[:count]) * self._inverses[:count])


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that are not ASCII white space."""
    space = np.concatenate(([True], (data == 32) | ((data >= 9) & (data <= 13)), [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def bucket_count(blocks: DataFrame) -> int:
    """How many buckets spread the keys of these blocks into tasks of even, bounded size."""
    return 8 + int((blocks.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES)


def requests(block: int, keys: np.ndarray, buckets: int, vals: np.ndarray | None = None) -> pd.DataFrame:
    """Rows that carry a block's sorted distinct keys, and a value each, to the keys' buckets."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(cuts))
    part = [slice(cuts[i], cuts[i + 1]) for i in used]
    return pd.DataFrame({"bucket": used.astype(np.int32), "block": np.full(len(used), block, np.int64),
                         "keys": [pack_keys(keys[p]) for p in part],
                         "vals": [b"" if vals is None else pack(vals[p]) for p in part]})


def answer(asked: DataFrame, vals_type, combine: Callable, packer: Callable = pack) -> DataFrame:
    """Answer every key from all blocks' values for it.

    ``combine(group, groups, vals)`` gets the number of the key each value
    belongs to, how many keys there are, and the values; it returns one answer
    per value.
    """
    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [unpack_keys(k) for k in rows["keys"]]
        sizes = np.fromiter(map(len, keys), np.int64, len(keys))
        known, group = distinct(np.concatenate(keys))
        vals = np.concatenate([unpack(v, vals_type) for v in rows["vals"]])
        out = np.split(combine(group, len(known), vals), np.cumsum(sizes)[:-1])
        once = np.arange(len(rows)) == 0
        return pd.DataFrame({"bucket": rows["bucket"], "block": rows["block"], "reply": [packer(x) for x in out],
                             "held": once * len(np.unique(group[vals != 0])), "total": once * int(vals.sum())})

    return asked.groupBy("bucket").applyInPandas(reduce, REPLY_SCHEMA)


def with_replies(blocks: DataFrame, **replies: DataFrame) -> DataFrame:
    """Each block with its answers to each set of requests, in the order of its keys."""
    for name, found in replies.items():
        gathered = found.groupBy("block").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("bucket", "reply"))),
                        lambda x: x["reply"]).alias(name))
        blocks = blocks.join(gathered, "block", "left")
    return blocks


def joined(parts, dtype, unpacker: Callable = unpack) -> np.ndarray:
    """A block's answers as one array, in the order of its keys."""
    found = [] if parts is None else [unpacker(x, dtype) for x in parts]
    return np.concatenate(found) if found else np.zeros(0, dtype)
