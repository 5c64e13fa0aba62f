"""Scoring texts with an n-gram model built as a weighted automaton.

A state is the last word read, and whether it was recited from a known passage. From it an arc leads to each word that followed
it in the training texts; any other word takes the failure arc to the state
without context, and a word never seen there takes another one into a second
automaton that spells it byte by byte. Every arc carries a probability and
failure arcs carry what the others leave over, so the probabilities of all
texts sum to one.

The automaton of a large corpus does not fit one machine. Each block of
documents therefore fetches only the arcs that its own texts can take, and
one pass from left to right over the block then follows them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import blocks as B

START, END = np.uint64(0x5BD1E995), np.uint64(0xC2B2AE35)
# Share of probability that a state gives to the words known to follow it: inside a
# passage known from training, and elsewhere.
RECITES, READS = 0.7, 0.2
# A passage counts as known once an arc is this many times likelier than its word alone.
TELLING = 100.0
# Longest run of bytes the spelling automaton counts, and the weight of its shorter contexts.
SPELLING_ORDER, SPELLING_PRIOR = 4, 2.0
_TOP = np.uint64(1) << np.uint64(63)


class _Arcs:
    """The tokens of a block and the keys of every arc they can take."""

    def __init__(self, block: B.Block) -> None:
        lower = np.frombuffer(block.raw.lower(), np.uint8)
        starts, ends = B.word_spans(lower)
        first = np.searchsorted(starts, np.append(block.starts, len(lower)))
        words = B.RollingHash(lower).of(starts, ends)
        self.tokens = np.insert(words, first[1:], END)
        self.begins = first[:-1] + np.arange(len(block.ids))
        before = np.concatenate(([START], self.tokens[:-1]))
        before[self.begins] = START
        self.train = np.repeat(block.marks, np.diff(np.append(self.begins, len(self.tokens))))

        singles, self.word = B.distinct(B.mixed(self.tokens) >> np.uint64(1))
        at = np.zeros(len(singles), np.int64)
        at[self.word] = np.arange(len(self.word))
        pairs, self.pair = B.distinct(B.mixed(before * np.uint64(31) + self.tokens) >> np.uint64(2))
        learned = np.bincount(self.word, self.train, len(singles))
        # Each distinct word once, between line feeds, for the spelling automaton.
        self.is_end = self.tokens[at] == END
        place = (at - np.searchsorted(self.begins, at, "right") + 1)[~self.is_end]
        letters = np.frombuffer(b"\n" + b"\n".join(
            [*(lower[a:b].tobytes() for a, b in zip(starts[place].tolist(), ends[place].tolist())), b""]), np.uint8)
        breaks = np.flatnonzero(letters == 10)
        self.spelled = breaks[:-1]
        lengths = np.diff(breaks)
        # How many bytes lie between each byte and the line feed before it, that one included.
        self.context = np.arange(1, len(letters)) - np.repeat(self.spelled, lengths)
        # A word teaches its spelling once per document, however documents are dealt to blocks.
        document = np.repeat(np.arange(len(block.ids)), np.diff(np.append(self.begins, len(self.tokens))))
        seen = pd.unique((document * len(singles) + self.word)[self.train]) % len(singles)
        taught = np.repeat(np.bincount(seen, minlength=len(singles))[~self.is_end], lengths)
        code = np.zeros(len(self.context), np.uint64)
        keys, grams_learned, self.gram, known = [], [], [], 0
        for n in range(SPELLING_ORDER):
            code[max(0, n - 1):] |= letters[:len(letters) - n][max(0, 1 - n):].astype(np.uint64) << np.uint64(8 * n)
            # Runs of each length have a range of keys of their own; what a run cannot reach counts as empty.
            run = B.mixed(np.where(self.context >= n, code, np.uint64(1 << 63))) >> np.uint64(4)
            grams, gram = B.distinct(run | np.uint64(12 + n) << np.uint64(60))
            keys.append(grams)
            grams_learned.append(np.bincount(gram, taught, len(grams)))
            self.gram.append((gram + known).astype(np.int32))
            known += len(grams)
        self.keys = np.concatenate((singles, pairs | _TOP, *keys))
        self.learned = np.concatenate((learned, np.bincount(self.pair, self.train, len(pairs)),
                                       *grams_learned)).astype(np.uint32)
        self.cuts = [len(singles), len(singles) + len(pairs)]

    def spelling(self, grams: np.ndarray) -> np.ndarray:
        """The probability of each distinct word, letter by letter; of an end, none."""
        chance = np.full(len(self.context), 1 / 256)
        for n in range(1, SPELLING_ORDER):
            counts = grams[self.gram[n - 1]].astype(float)
            known = np.concatenate((counts[-1:], counts[:-1]))
            longer = (grams[self.gram[n]] + SPELLING_PRIOR * chance) / (known + SPELLING_PRIOR)
            chance = np.where(self.context >= n, longer, chance)
        out = np.zeros(len(self.is_end))
        if len(chance):
            out[~self.is_end] = 10 ** np.maximum(np.add.reduceat(np.log10(chance), self.spelled), -290)
        return out

    def follow(self, counts: np.ndarray, tokens: int, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count in training, and the log10 probability of the arcs taken to it."""
        singles, pairs, grams = np.split(counts.astype(float), self.cuts)
        fresh = np.where(self.is_end, 0.5, 0.5 * self.spelling(grams))
        alone = ((singles + (words + 1) * fresh) / (tokens + words + 1))[self.word]
        count = singles[self.word]
        state = np.concatenate(([0.0], count[:-1]))
        state[self.begins] = singles[self.is_end][0]
        arc = pairs[self.pair]
        after = arc / np.maximum(state, 1)
        recites = np.concatenate(([False], (after > TELLING * alone)[:-1]))
        recites[self.begins] = False
        known = np.where(state > 0, np.where(recites, RECITES, READS), 0.0)
        return count, np.log10(known * after + (1 - known) * alone)


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every text under a model of the texts where ``train`` holds.

    Letters A to Z count as lower case; tokens are the runs of characters other
    than ASCII white space, then one end. Returns, per row of ``docs``: the id,
    ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (words drawn independently, add-one smoothing over the
    vocabulary and one unknown word) and ``score``. Null and empty texts are a
    lone end. A score depends on the texts alone, not on how rows are partitioned.
    Without any training text every word is spelled. Ids must be
    integers or null; repeated rows are scored and learned as often as they occur.
    """
    packed = B.text_blocks(docs, id_col, F.col(f"`{text_col}`"), train)
    buckets = -(-B.bucket_count(packed) // 4) * 4

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, _ in B.read_blocks(batches):
            arcs = _Arcs(block)
            yield B.requests(block.number, arcs.keys, buckets, arcs.learned)

    def total(group: np.ndarray, groups: int, learned: np.ndarray) -> np.ndarray:
        return np.bincount(group, learned, groups)[group].astype(np.uint64)

    counts = B.answer(packed.mapInPandas(ask, B.REQUEST_SCHEMA), np.uint32, total, B.pack_bytewise).checkpoint()
    words, tokens = (int(x or 0) for x in counts.where(F.col("bucket") < buckets // 2).agg(
        F.sum("held"), F.sum("total")).first())

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, row in B.read_blocks(batches):
            arcs = _Arcs(block)
            count, chance = arcs.follow(B.joined(row.counts, np.uint64, B.unpack_bytewise), tokens, words)
            base = np.log10((count + 1) / (tokens + words + 1))
            yield pd.DataFrame({
                "id": pd.array(block.ids, "Int64"), "n_tokens": np.diff(np.append(arcs.begins, len(count))),
                "n_known": np.add.reduceat((count > 0).astype(np.int64), arcs.begins), "train_tokens": tokens,
                "base_score": np.add.reduceat(base, arcs.begins), "score": np.add.reduceat(chance, arcs.begins)})

    return B.with_replies(packed, counts=counts).mapInPandas(
        score, "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ).withColumnRenamed("id", id_col)
