"""Periodic runs, spelling variants and multiset fingerprints against brute force on made-up rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm import multiset_fingerprints as prints
from starmart.llm import periodic_runs, spelling_variants

_random = random.Random(11)


def _runs(words):
    found = set()
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            part = words[i:j + q]
            if j > i and len(part) >= max(24, 3 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.add((i, len(part), q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def _looped(alphabet, period, times, around):
    unit = _random.choices(alphabet, k=period)
    side = [_random.choices(alphabet, k=around) for _ in range(2)]
    return " ".join(side[0] + unit * times + unit[:period // 2] + side[1])


# Made-up texts: loops of many periods, loops within loops, few distinct words, odd white space.
LOOPS = [None, "", " \t\n", "a " * 23, "a " * 24, "a b " * 12 + "a", "word with spaces " * 9,
         ("x y " * 15 + "z ") * 4, *(_looped("ab", p, 4, 30) for p in (1, 2, 3, 5, 8, 16, 17, 33)),
         *(_looped([f"w{i}" for i in range(50)], p, 3, 40) for p in (7, 8, 9, 31, 32, 64, 65)),
         *(" ".join(_random.choices("ab", k=300)) for _ in range(4))]


def test_periodic_runs_equal_brute_force(spark):
    rows = [(i if i % 5 else None, t, 1, "x") for i, t in enumerate([*LOOPS, LOOPS[8]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, found string").repartition(3)
    got = periodic_runs.find_periodic_runs(docs).collect()
    want = []
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        runs = _runs(words)
        lost = {k for start, length, period in runs for k in range(start + period, start + length)}
        want.append((i, len(words), runs, b" ".join(w for k, w in enumerate(words) if k not in lost).decode()))
    assert sorted(map(repr, want)) == sorted(repr((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed_text)) for r in got)
    assert periodic_runs.find_periodic_runs(docs.limit(0)).count() == 0


def _variants(words):
    known = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    found = {w: [x for x in known if near(w, x)] for w in known}
    form = {w: min(found[w], key=lambda x: (-known[x], x), default=None) for w in known}
    form = {w: x if x and known[x] >= 5 * known[w] else None for w, x in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), known[w], len(found[w]), known.get(form[w])) for w in known}


@pytest.mark.parametrize("box", [20_000, 40, 3])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, box):
    # Small boxes are split into parts, as many words share their letters.
    monkeypatch.setattr(spelling_variants, "WORDS_PER_BOX", box)
    words = Counter({"".join(_random.choices("abcé", k=_random.randint(5, 9))): 5 ** _random.randint(0, 5) for _ in range(500)})
    words.update({"a" * 40: 5, "a" * 41: 25, "a" * 42: 125})
    rows = [(w, n - 1, 0) for w, n in words.items()] + [(w, 1, 0) for w in words] + [(None, 9, 0)]
    df = spark.createDataFrame(rows, "word string, n long, form int").repartition(3)
    got = {r.word: tuple(r)[1:] for r in spelling_variants.group_variants(df).collect()}
    assert got == _variants(words)


def test_words_are_counted_over_all_texts(spark):
    texts = [None, "", "Straße STRASSE straße, x1y", "ÀB àb ab ab"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(2)
    got = {r.word: r.n for r in spelling_variants.count_words(docs).collect()}
    assert got == {"straße": 2, "strasse": 1, "x": 1, "y": 1, "Àb": 1, "àb": 1, "ab": 2}
    none = spelling_variants.count_words(docs.limit(0))
    assert none.count() == 0 and spelling_variants.group_variants(none).count() == 0


def test_fingerprints_follow_paragraphs(spark):
    lines = [" ".join(_random.choices([f"w{i}" for i in range(90)], k=60)) for _ in range(8)]
    texts = {1: "\n".join(lines), 2: "\n".join(lines[::-1]), 3: "\n".join([*lines, lines[0]]), 4: "\n".join(lines[:4]),
             5: "\n".join(lines[4:]), 6: "", 7: None, 8: "one", 9: "two", 10: " ".join(f"v{i}" for i in range(400))}
    # The first row comes three times, and rows without an id are told apart by their text.
    rows = [*texts.items(), (1, texts[1]), (1, texts[1]), (None, "a"), (None, "b")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, pair int").repartition(3)
    found = prints.fingerprint_documents(docs).collect()
    assert len(found) == len(texts) + 2
    got = {r.doc_id: r.fingerprint for r in found}
    assert got[1] == got[2] and got[6] == got[7]
    assert len({tuple(r.fingerprint) for r in found}) == len(found) - 2
    pairs = spark.createDataFrame([(a, b, got[a], got[b]) for a in texts for b in texts], "a int, b int, one array<long>, other array<long>")
    likeness, plus, minus = {}, {}, {}
    for r in pairs.select("a", "b", prints.likeness(F.col("one"), F.col("other")).alias("near"), prints.added(F.col("one"), F.col("other")).alias("plus"),
                          prints.removed(F.col("one"), F.col("other")).alias("minus")).collect():
        likeness[r.a, r.b], plus[r.a, r.b], minus[r.a, r.b] = r.near, r.plus, r.minus
    assert plus[4, 5] == got[1] and minus[1, 4] == got[5]
    assert likeness[1, 2] == 1 and likeness[1, 3] > 0.85 and 0.45 < likeness[1, 4] < 0.95 and likeness[1, 10] < 0.4
    assert prints.fingerprint_documents(docs.limit(0)).count() == 0
