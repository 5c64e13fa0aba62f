"""Finding documents that hold test passages, also in another order.

Greedy string tiling covers a test text with the longest stretches it shares
with a document. Stretches of ``min_match`` words that both hold are the seeds;
their hashes are compared with a rolling hash over the documents. Seeds that
continue each other form matches, and the longest match whose words are still
free is marked again and again until none is left. How much of the test text is
covered then does not depend on the order in which the document has its parts.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.blocks import RollingHash, word_spans

# Bytes of test texts that each task holds at a time; a larger test set takes more passes.
PASS_BYTES = 16 << 20
# Bytes of documents hashed at a time.
SLICE_BYTES = 2 << 20
# ASCII punctuation separates words.
_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() or c == 10 else 32 for c in range(256))


class _Seeds:
    """Hashes of every stretch of a fixed number of words in several texts."""

    def __init__(self, texts: list[bytes], length: int) -> None:
        data = np.frombuffer(b"\n".join([*(t.replace(b"\n", b" ").translate(_PLAIN) for t in texts), b""]), np.uint8)
        starts, ends = word_spans(data)
        bounds = np.cumsum([len(t) + 1 for t in texts])
        self.text = np.searchsorted(bounds, starts, "right")
        self.first = np.searchsorted(self.text, np.arange(len(texts) + 1))
        words = RollingHash(RollingHash(data).of(starts, ends))
        places = np.arange(max(0, len(starts) - length + 1))
        self.places = places[self.text[places] == self.text[places + length - 1]] if len(places) else places
        self.hashes = words.of(self.places, self.places + length)


def tile(pairs: list[tuple[int, int]], length: int) -> int:
    """Words of the test text covered by tiles, given the places (test, document) of shared seeds."""
    shared = set(pairs)
    matches = []
    for test, doc in shared:
        if (test - 1, doc - 1) not in shared:
            run = 1
            while (test + run, doc + run) in shared:
                run += 1
            matches.append((-(run + length - 1), test, doc))
    heapq.heapify(matches)
    used_test: set[int] = set()
    used_doc: set[int] = set()
    while matches:
        size, test, doc = heapq.heappop(matches)
        free = [test + i not in used_test and doc + i not in used_doc for i in range(-size)]
        if all(free):
            used_test.update(range(test, test - size))
            used_doc.update(range(doc, doc - size))
            continue
        start = 0
        for i, is_free in enumerate([*free, False]):
            if not is_free:
                if i - start >= length:
                    heapq.heappush(matches, (start - i, test + start, doc + start))
                start = i + 1
    return len(used_test)


def find_test_passages(docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       test_id_col: str = "item_id", test_text_col: str = "text", min_match: int = 5,
                       min_coverage: float = 0.5) -> DataFrame:
    """Pairs of documents and test texts of which the document holds ``min_coverage`` or more.

    Case and ASCII punctuation do not matter. Returns the two ids (``item_id`` is
    prefixed with ``test_`` if both have one name) and ``coverage``, the share of
    the test text's words that tiles of at least ``min_match`` words cover. Null
    texts hold nothing; test texts shorter than ``min_match`` words match nothing.
    Repeated rows are reported as often as they occur.
    """
    spark = docs.sparkSession
    known = tests.select(F.col(f"`{test_id_col}`").alias("id"), F.lower(F.col(f"`{test_text_col}`").cast("string")).alias("text")
                         ).where("text is not null")
    passes = 1 + int(known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    test_name = test_id_col if test_id_col != id_col else f"test_{test_id_col}"
    # Ids travel as text: whole numbers next to a null would lose digits in pandas.
    source = docs.select(F.col(f"`{id_col}`").cast("string"), F.lower(F.col(f"`{text_col}`").cast("string")).cast("binary").alias("text")
                         ).where("text is not null")
    schema = T.StructType([source.schema[0], T.StructField(test_name, known.schema["id"].dataType),
                           T.StructField("coverage", T.DoubleType())])

    def search(part: list) -> DataFrame:
        held = spark.sparkContext.broadcast(([row.id for row in part], [row.text.encode() for row in part]))

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            ids, texts = held.value
            seeds = _Seeds(texts, min_match)
            order = np.argsort(seeds.hashes, kind="stable")
            hashes, places = seeds.hashes[order], seeds.places[order]
            sizes = np.diff(seeds.first)
            for batch in batches:
                size = np.cumsum(batch["text"].map(len).to_numpy()) // SLICE_BYTES
                for _, rows in batch.groupby(size, sort=False):
                    doc = _Seeds([bytes(x) for x in rows["text"]], min_match)
                    low = np.searchsorted(hashes, doc.hashes)
                    high = np.searchsorted(hashes, doc.hashes, "right")
                    shared = defaultdict(list)
                    for i in np.flatnonzero(high > low).tolist():
                        at = int(doc.places[i])
                        for test in places[low[i]:high[i]].tolist():
                            shared[int(doc.text[at]), int(seeds.text[test])].append((test, at))
                    found = [(rows.iat[d, 0], ids[t], tile(pairs, min_match) / int(sizes[t]))
                             for (d, t), pairs in shared.items()
                             if len({p for p, _ in pairs}) * min_match >= min_coverage * sizes[t]]
                    found = [row for row in found if row[2] >= min_coverage]
                    yield pd.DataFrame(found, columns=schema.names)

        return source.mapInPandas(find, schema)

    numbered = known.withColumn("pass", F.pmod(F.xxhash64("text"), F.lit(passes)))
    found = None
    for number in range(passes):
        part = search(numbered.where(F.col("pass") == number).collect())
        found = part if found is None else found.unionByName(part)
    return found.withColumn(id_col, F.col(f"`{id_col}`").cast(docs.schema[id_col].dataType))
