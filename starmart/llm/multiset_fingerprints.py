"""Document fingerprints that add up over paragraphs.

Every paragraph (a line of the text) is hashed to a wide vector, and a document's
fingerprint is the sum of its paragraphs' vectors, each lane modulo a power of two. The
order of paragraphs does not matter, repeats count, and a stored fingerprint can follow
an edit: :func:`added` and :func:`removed` give the fingerprint after paragraphs came or
went, without the rest of the text.

A paragraph's vector has three parts:

* ``EXACT_LANES`` lanes hashed from the whole paragraph. They tell collections of
  paragraphs apart.
* one lane that counts the paragraph's word pairs (each word with the one after it; the
  last word stands alone).
* ``LIKENESS_LANES`` lanes, each counting the word pairs whose hash has a certain bit.
  They say how much two texts share (:func:`likeness`), as few words changed leave most
  pairs as they were.

All of it runs as built-in expressions. Word pairs are summed up per task before the
shuffle, which carries one row per document and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT_LANES = 8
LIKENESS_LANES = 64
# All lanes are counted modulo this power of two.
MODULUS = 1 << 32

# Two lanes in one number: bits 0 and 32.
_PAIR = (1 << 32) | 1
_HALVES = {"low": lambda n: n.bitwiseAND(F.lit(MODULUS - 1)), "high": lambda n: F.shiftrightunsigned(n, 32)}


def paragraphs(text: Column) -> Column:
    """The lines of a text; an empty text has one empty line."""
    return F.split(text, "\n")


def _word_pairs(line: Column) -> Column:
    """A hash for each word of a paragraph together with its successor."""
    return F.get(F.transform(F.array(F.split(line, " ")), lambda words: F.zip_with(
        words, F.slice(words, 2, F.size(words)), lambda word, following: F.xxhash64(word, following))), F.lit(0))


def fingerprint_documents(docs: DataFrame, id_cols: Sequence[str] = ("doc_id",), text_col: str = "text",
                          out: str = "fingerprint") -> DataFrame:
    """The fingerprint of every document, as an array of lanes, beside its id columns.

    Texts with the same paragraphs, repeats included, have equal fingerprints in any order;
    others differ save for a chance of about one in 2^250.
    A null text counts as empty. Rows that share both the ids and the text count as one
    document; rows without an id are told apart by their text. Other columns are dropped,
    whatever their names, and an empty table gives an empty result. A document whose text and
    repeated rows hold two billion words or more ends the job with an overflow error.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    ids = [f"id{i}" for i in range(len(id_cols))]
    rows = docs.select(*[F.col(f"`{c}`").alias(i) for c, i in zip(id_cols, ids)], text.alias("text"))
    lines = rows.select(*ids, F.xxhash64("text").alias("one"), F.xxhash64("text", F.lit(1)).alias("other"),
                        F.posexplode(paragraphs(F.col("text"))).alias("line_place", "line"))
    hashes = [F.xxhash64("line", F.lit(seed)).alias(f"h{seed}") for seed in range(EXACT_LANES // 2)]
    pairs = lines.select(*ids, "one", "other", "line_place", *hashes, F.posexplode(_word_pairs(F.col("line"))).alias("place", "pair"))
    # A paragraph's own hashes count once, with its first pair.
    first = F.col("place") == 0
    exact = [F.sum(F.when(first, half(F.col(f"h{seed}"))).otherwise(0)).alias(f"e{seed}{name}")
             for seed in range(EXACT_LANES // 2) for name, half in _HALVES.items()]
    bits = [F.sum(F.shiftright("pair", bit).bitwiseAND(F.lit(_PAIR))).alias(f"s{bit}") for bit in range(LIKENESS_LANES // 2)]
    # A repeated row brings everything again: the sums are divided by the number of rows.
    summed = pairs.groupBy(*ids, "one", "other").agg(
        F.count_if(first & (F.col("line_place") == 0)).alias("rows"), F.count("pair").alias("pairs"), *exact, *bits)
    lanes = [F.col(f"e{seed}{name}") for seed in range(EXACT_LANES // 2) for name in _HALVES]
    lanes += [F.col("pairs"), *(half(F.col(f"s{bit}")) for bit in range(LIKENESS_LANES // 2) for half in _HALVES.values())]
    return summed.select(*[F.col(i).alias(c) for c, i in zip(id_cols, ids)],
                         F.array(*[_divided(lane) % MODULUS for lane in lanes]).alias(out))


def _divided(total: Column) -> Column:
    """A sum over repeated rows as that of one row; it divides evenly."""
    return F.when(F.col("rows") == 1, total).otherwise((total - total % F.col("rows")) / F.col("rows")).cast("long")


def added(one: Column, other: Column) -> Column:
    """The fingerprint of the paragraphs of both."""
    return F.zip_with(one, other, lambda a, b: (a + b) % MODULUS)


def removed(one: Column, other: Column) -> Column:
    """The fingerprint of ``one`` without the paragraphs of ``other``."""
    return F.zip_with(one, other, lambda a, b: (a - b + MODULUS) % MODULUS)


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal digits, eight per lane."""
    return F.array_join(F.transform(fingerprint, lambda lane: F.lower(F.lpad(F.hex(lane), 8, "0"))), "")


def likeness(one: Column, other: Column) -> Column:
    """How much two fingerprinted texts share, from 0 to 1; 1 for equal fingerprints.

    An estimate of the cosine between the texts' counts of word pairs, with a standard
    error of about 0.12 for texts that share nothing and less for similar ones. Null if
    either is null.
    """
    def centred(fingerprint: Column) -> Column:
        # Each pair sets a bit or not: bits set less bits not set.
        pairs = F.element_at(fingerprint, EXACT_LANES + 1)
        return F.transform(F.slice(fingerprint, EXACT_LANES + 2, LIKENESS_LANES), lambda n: (2 * n - pairs).cast("double"))

    def product(a: Column, b: Column) -> Column:
        return F.reduce(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    a, b = centred(one), centred(other)
    norms = F.sqrt(product(a, a) * product(b, b))
    cosine = F.when(norms > 0, product(a, b) / norms).otherwise(0.0)
    return F.when(one == other, 1.0).when(one.isNotNull() & other.isNotNull(), F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0)))
