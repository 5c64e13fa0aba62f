"""Grouping words that differ by one letter with the spelling they most likely stand for.

Words are points: their letters counted by kind. Inserting, deleting or replacing one
letter raises at most one count by one and lowers at most one by one, so the points of
two such spellings are at most two apart (sum of absolute differences). K-d trees over
the points find all words in that range: a query leaves a box aside as soon as reaching
it would take more than one raise or one lowering. The letters of the words found are
then compared in order.

The tree has two parts. The upper part is fitted on a bounded sample of words and only
deals words to tasks: each word lies in one box, and is sent as a query to every box
that its range touches. Within a task, one tree per word length answers the queries of
the same and the neighbouring lengths. A box that holds more words than planned, as many
anagrams do, is split over several tasks that each get all of its queries.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import shared_dir

# Letters are counted by code point modulo this number, in any script.
KINDS = 32
# Words that one task holds as points, the most boxes, and the words sampled to place them.
WORDS_PER_BOX = 20_000
MOST_BOXES = 4_096
SAMPLE_WORDS = 100_000
# Points that are compared with a query one by one, and comparisons made at a time.
POINTS_PER_LEAF = 16
COMPARED_AT_ONCE = 1 << 16
# Distinct words that a task counts before it passes them on.
COUNTED_AT_ONCE = 500_000

LETTERS = "[A-Za-zÀ-ÿ]"


def count_words(docs: DataFrame, text_col: str = "text", letters: str = LETTERS, least_length: int = 1) -> DataFrame:
    """Every word of the texts with its number of occurrences, as ``word`` and ``n``.

    Words are the longest runs of ``letters`` (a character class), with A-Z in lower case;
    shorter ones than ``least_length`` are left out. Null and empty texts have none. Tasks add up their
    own counts first, so a very frequent word takes one row per task.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find, seen = re.compile(f"{letters}{{{least_length},}}").findall, Counter()

        def rows() -> pd.DataFrame:
            return pd.DataFrame({"word": list(seen), "n": list(seen.values())})

        for batch in batches:
            for text in batch["text"]:
                seen.update(find(bytes(text).lower().decode()))
                if len(seen) > COUNTED_AT_ONCE:
                    yield rows()
                    seen.clear()
        if seen:
            yield rows()

    texts = docs.select(F.col(f"`{text_col}`").cast("string").cast("binary").alias("text")).where("text is not null")
    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def group_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Each word's near words and the form it is most likely a variant of.

    ``words`` has ``word`` and ``n``; other columns are ignored, counts of repeated words add
    up and null words are left out. Words with fewer letters or occurrences than asked take
    no part. Two words are near if one inserted, deleted or replaced letter separates them.

    Returns per word: ``n``; ``n_near``, its number of near words; ``form``, the near word
    with the most occurrences (ties: the first in code-point order) if it has at least
    ``ratio`` times the word's own, with ``form_n``, else null; and ``root``, the last word
    reached from form to form, or the word itself. ``ratio`` must be more than 1.
    """
    if ratio <= 1:
        raise ValueError("ratio must be more than 1, or forms could lead in a circle")
    spark = words.sparkSession
    shared_dir(spark)
    known = (words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
             .where(F.col("n") >= least_count).checkpoint())
    total, most = known.agg(F.count("*"), F.max("n")).first()
    boxes = min(MOST_BOXES, -(-total // WORDS_PER_BOX))
    sample = []
    if boxes > 1:
        # The words with the smallest hashes, so that every run draws the same ones.
        sample = [r.word for r in known.orderBy(F.xxhash64("word"), "word").select("word").limit(SAMPLE_WORDS).collect()]
    tree = _upper_tree(letter_counts(sample), boxes)
    near = _dealt(known, tree).groupBy("box", "part").applyInPandas(
        _near_in_box, "word string, n long, n_near long, form_n long, form string")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("order"), "form")))
    found = near.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    leads = -F.col("best.order") >= ratio * F.col("n")
    forms = found.select("word", F.when(leads, F.col("best.form")).alias("form"), "n", "n_near",
                         F.when(leads, -F.col("best.order")).alias("form_n")).checkpoint()
    # From form to form n grows by the ratio, which bounds the steps; each round doubles those taken.
    steps = math.log(max(most or 1, 2), ratio) + 1
    roots = forms.select("word", F.coalesce("form", "word").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root").select("word", F.col("next").alias("root")).checkpoint()
    return forms.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")


def letter_counts(words: list[str]) -> np.ndarray:
    """One row per word: how often each kind of letter occurs in it."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    cells = np.repeat(np.arange(len(words)), sizes) * KINDS + codes % KINDS
    return np.bincount(cells, minlength=len(words) * KINDS).reshape(-1, KINDS).astype(np.int32)


def _split(points: np.ndarray) -> tuple[int, int] | None:
    """The kind of letter, and the highest count left of the cut, that halve the points best."""
    best, middle = None, len(points) / 2
    for kind in np.argsort(-points.var(axis=0))[:4]:
        below = np.cumsum(np.bincount(points[:, kind]))
        cut = int(np.abs(below - middle).argmin())
        if 0 < below[cut] < len(points) and (best is None or abs(below[cut] - middle) < best[0]):
            best = abs(below[cut] - middle), int(kind), cut
    return best and best[1:]


def _upper_tree(points: np.ndarray, boxes: int) -> tuple:
    """Nested (kind, cut, left, right), with a box number in place of a node where it ends."""
    numbers = iter(range(max(boxes, 1)))

    def grow(points: np.ndarray, share: int):
        found = _split(points) if share > 1 and len(points) > 1 else None
        if found is None:
            return next(numbers)
        left = points[:, found[0]] <= found[1]
        return *found, grow(points[left], share // 2), grow(points[~left], share - share // 2)

    return grow(points, boxes)


def _both_sides(counts: np.ndarray, cut: int, raises: np.ndarray, lowers: np.ndarray):
    """Who may go left and right of a cut, and the raises and lowerings they have left there."""
    left = (counts <= cut) | ((counts == cut + 1) & (lowers > 0))
    right = (counts > cut) | ((counts == cut) & (raises > 0))
    return (left, raises[left], (lowers - (counts > cut))[left]), (right, (raises - (counts <= cut))[right], lowers[right])


def _boxes(tree, points: np.ndarray, changes: int) -> tuple[np.ndarray, ...]:
    """Pairs of a point and a box within so many raises and lowerings of it, and those left over there."""
    found = []

    def walk(node, rows, raises, lowers) -> None:
        if not len(rows):
            return
        if not isinstance(node, tuple):
            found.append((rows, np.full(len(rows), node), raises, lowers))
            return
        kind, cut, *sides = node
        for side, (goes, up, down) in zip(sides, _both_sides(points[rows, kind], cut, raises, lowers)):
            walk(side, rows[goes], up, down)

    budget = np.full(len(points), changes)
    walk(tree, np.arange(len(points)), budget, budget)
    return tuple(np.concatenate(part) for part in zip(*found))


def _dealt(known: DataFrame, tree) -> DataFrame:
    """Each word once as a point of its box, and as a query of every box that it may reach."""
    def homes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"box": _boxes(tree, letter_counts(list(batch["word"])), 0)[1]})

    # Parts per box, only for boxes that hold far more words than planned: at most one row per box.
    sizes = known.select("word").mapInPandas(homes, "box int").groupBy("box").count().where(
        F.col("count") > 4 * WORDS_PER_BOX).collect()
    parts = {row.box: -(-row["count"] // WORDS_PER_BOX) for row in sizes}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, n, spread = (batch[name].to_numpy(kind) for name, kind in (("word", object), ("n", int), ("spread", int)))
            points = letter_counts(list(words))

            def rows(found: tuple[np.ndarray, ...], part: np.ndarray, point: bool) -> pd.DataFrame:
                places, box, raises, lowers = found
                return pd.DataFrame({"word": words[places], "n": n[places], "box": box, "part": part, "point": point,
                                     "raises": raises, "lowers": lowers})

            def copies(box: np.ndarray) -> np.ndarray:
                return np.array([parts.get(b, 1) for b in box.tolist()], int)

            found = _boxes(tree, points, 0)
            yield rows(found, spread[found[0]] % copies(found[1]), True)
            found = _boxes(tree, points, 1)
            times = copies(found[1])
            part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            yield rows(tuple(np.repeat(column, times) for column in found), part, False)

    spread = F.pmod(F.xxhash64("word"), F.lit(1 << 31)).alias("spread")
    return known.select("word", "n", spread).mapInPandas(
        deal, "word string, n long, box int, part long, point boolean, raises int, lowers int")


def _near_in_box(rows: pd.DataFrame) -> pd.DataFrame:
    """For each query of a box: how many of its points are near, and the most frequent of them."""
    points = rows[rows["point"]].sort_values(["n", "word"], ascending=[False, True])
    queries = rows[~rows["point"]]
    budgets = queries[["raises", "lowers"]].to_numpy()
    near, best = np.zeros(len(queries), np.int64), np.full(len(queries), len(points))
    by_length, asked = (words.groupby(words["word"].str.len().to_numpy()).indices for words in (points, queries))
    for length, here in by_length.items():
        held = list(points["word"].iloc[here])
        for other in (length - 1, length, length + 1):
            if other in asked:
                asking = list(queries["word"].iloc[asked[other]])
                for query, point in _near_pairs(asking, held, budgets[asked[other]]):
                    query, point = asked[other][query], here[point]
                    near += np.bincount(query, minlength=len(near))
                    np.minimum.at(best, query, point)
    some = best < len(points)
    names = np.append(points["word"].to_numpy(object), None)
    counts = pd.array(np.append(points["n"].to_numpy(), 0)[best], "Int64")
    counts[~some] = pd.NA
    return pd.DataFrame({"word": queries["word"], "n": queries["n"], "n_near": near, "form_n": counts,
                         "form": names[best]})


def _letters(words: list[str]) -> np.ndarray:
    """The code points of words of one length, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)


def _near_pairs(asking: list[str], held: list[str], budgets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, point) one edit apart; all queries have one length, and all points.

    ``budgets`` has the raises and lowerings that each query has left in this box.
    """
    wanted, stored = letter_counts(asking), letter_counts(held)
    query_letters, point_letters = _letters(asking), _letters(held)
    longer = len(held[0]) - len(asking[0])

    def walk(here: np.ndarray, rows: np.ndarray, raises: np.ndarray, lowers: np.ndarray):
        if not len(rows):
            return
        cut = _split(stored[here]) if len(here) > POINTS_PER_LEAF else None
        if cut is None:
            step = max(1, COMPARED_AT_ONCE // len(here))
            for start in range(0, len(rows), step):
                some = rows[start:start + step]
                apart = np.abs(wanted[some][:, None] - stored[here][None]).sum(axis=2)
                query, point = np.nonzero(apart <= 2)
                query, point = some[query], here[point]
                near = one_edit(query_letters[query], point_letters[point])
                yield query[near], point[near]
            return
        left = stored[here, cut[0]] <= cut[1]
        sides = _both_sides(wanted[rows, cut[0]], cut[1], raises, lowers)
        for part, (goes, up, down) in zip((here[left], here[~left]), sides):
            yield from walk(part, rows[goes], up, down)

    yield from walk(np.arange(len(held)), np.arange(len(asking)), budgets[:, 0] * (longer >= 0), budgets[:, 1] * (longer <= 0))


def one_edit(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Row by row: whether exactly one inserted, deleted or replaced letter separates the words."""
    if one.shape[1] == other.shape[1]:
        return (one != other).sum(axis=1) == 1
    short, long = (one, other) if one.shape[1] < other.shape[1] else (other, one)
    head = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= short.shape[1]
