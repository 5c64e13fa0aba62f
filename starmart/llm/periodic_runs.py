"""Finding stretches of text that repeat themselves at once, and cutting the repeats.

A periodic run is a stretch of consecutive words in which every word equals the one
a fixed number of words (the period) before it, for three periods or more: a line
pasted over and over, a looping generator, a menu in a template.

The search is seed and extend over diagonals, where a diagonal is one document's
words laid against themselves at a lag:

* A run of period q and at least three periods matches itself at lag q over at least
  2q words (and 16, as runs have 24 words or more). So for lags above k/2 and up to k
  every run holds two equal sequences of k words a lag apart. Sequences are indexed
  for k = 16, 32, 64 and so on, each level built from pairs of the one before and only
  where a sequence occurs more than once in its document.
* Within a run the next occurrence of a sequence is always one period later, as the
  sequence is as long as the period. Comparing neighbouring occurrences therefore
  finds every run, and a text of one word repeated stays linear.
* Each pair of occurrences seeds an extension along its diagonal. A table keeps, per
  lag, how far the last extension reached, and seeds inside it are skipped.

Documents are independent: the work is one pass without a shuffle. Tasks handle a
few hundred thousand words at a time; a longer document makes a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run has at least so many words and so many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
# Every run matches itself at its period over at least so many words.
FIRST_SEQUENCE = 16
# Words that a task compares at a time.
WORDS_AT_ONCE = 400_000

RESULT = ("n_words long, runs array<struct<start: long, length: long, period: long>>, "
          "collapsed_text string")


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_words``, its periodic ``runs`` and its ``collapsed_text``.

    Words are separated by ASCII white space. ``runs`` holds every longest stretch of
    at least 24 words and three periods, as ``start`` (word number from 0), ``length``
    and smallest ``period`` in words, by start, then period. ``collapsed_text`` has the
    words left when each run keeps its first period only, joined by one space.

    A null or empty text has no words and no runs, and an empty string is left. Rows are
    judged one by one, so repeated rows and null ids each give a row. Columns other than
    the id are dropped, whatever their names; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).cast("binary")
    found = docs.select(F.col(f"`{id_col}`"), F.pandas_udf(_runs_of_texts, RESULT)(text).alias("found"))
    return found.select(F.col(f"`{id_col}`"), "found.n_words", "found.runs", "found.collapsed_text")


def _runs_of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows, group, size = [], [], 0
        for text in texts:
            words = bytes(text).split()
            if group and size + len(words) > WORDS_AT_ONCE:
                rows += _rows(group)
                group, size = [], 0
            group.append(words)
            size += len(words)
        rows += _rows(group)
        yield pd.DataFrame(rows, columns=["n_words", "runs", "collapsed_text"])


def _rows(group: list[list[bytes]]) -> list[tuple]:
    rows = []
    for words, runs in zip(group, periodic_runs(group)):
        kept = words
        if runs:
            steps = np.zeros(len(words) + 1, np.int64)
            for start, length, period in runs:
                steps[start + period] += 1
                steps[start + length] -= 1
            kept = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
        rows.append((len(words), [dict(zip(("start", "length", "period"), run)) for run in runs],
                     b" ".join(kept).decode()))
    return rows


def periodic_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each list of words as (start, length, period), by start, then period."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    found = [[] for _ in texts]
    flat = np.empty(int(sizes.sum()), object)
    flat[:] = [word for words in texts for word in words]
    words = pd.factorize(flat)[0].astype(np.int64)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    covered: dict[int, int] = {}
    for place, lag in _seeds(words, text_of):
        # Positions grow within a lag, so the furthest end reached so far tells all.
        if place < covered.get(lag, 0):
            continue
        number = text_of[place]
        first, last = int(ends[number] - sizes[number]), int(ends[number])
        start = place - _equal_steps(words[first:place][::-1], words[first + lag:place + lag][::-1])
        end = place + _equal_steps(words[place:last - lag], words[place + lag:last])
        covered[lag] = end
        length = end + lag - start
        if length >= max(LEAST_WORDS, LEAST_PERIODS * lag):
            found[number].append((start - first, length, lag))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def _seeds(words: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where a long sequence occurs again one lag later, by lag and place, neighbours left out."""
    # names: per place the number of the sequence that starts there, -1 if it occurs only once.
    places = np.arange(len(words))
    names, places = _repeated(text_of * (words.max(initial=0) + 1) + words, places)
    length = 1
    while len(places):
        if length >= FIRST_SEQUENCE:
            order = np.argsort(names, kind="stable")
            here, name = places[order], names[order]
            lag = np.diff(here)
            near = (name[1:] == name[:-1]) & (lag <= length) & ((lag > length // 2) | (length == FIRST_SEQUENCE))
            here, lag = here[:-1][near], lag[near]
            order = np.lexsort((here, lag))
            here, lag = here[order], lag[order]
            # The place after a seed of the same lag lies inside that seed's extension.
            new = np.ones(len(here), bool)
            new[1:] = (np.diff(lag) != 0) | (np.diff(here) != 1)
            yield from zip(here[new].tolist(), lag[new].tolist())
        at = np.full(len(words) + length, -1, np.int64)
        at[places] = names
        second = at[places + length]
        both = second >= 0
        names, places = _repeated(names[both] * (names.max() + 1) + second[both], places[both])
        length *= 2


def _repeated(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number equal keys alike and keep those that occur more than once."""
    names, known = pd.factorize(keys)
    often = np.bincount(names, minlength=len(known))[names] > 1
    return names[often].astype(np.int64), places[often]


def _equal_steps(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading values of two arrays of one length are equal."""
    done, step = 0, 64
    while done < len(one):
        differs = one[done:done + step] != other[done:done + step]
        if differs.any():
            return done + int(differs.argmax())
        done, step = done + step, step * 2
    return len(one)
