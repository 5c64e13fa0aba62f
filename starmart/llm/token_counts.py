"""Counting a subword tokenizer's tokens with a finite-state transducer.

A byte-pair tokenizer merges neighbouring pieces, so no token can span two
neighbouring characters that no vocabulary piece holds side by side. At such
places (before a space, around a line break) the transducer is back in its
start state. Between them each step reads one whole unit of text, and its arc
is annotated with the number of tokens the unit yields; arcs are compiled from
the tokenizer itself when first taken.

A long text is cut into chunks that are read separately. A chunk does not know
the state it starts in, so its result is a state map: the text before its first
safe cut, the tokens counted between its cuts, and the text after its last one.
Two neighbouring maps compose into one, in any grouping, so a text's maps are
combined pairwise until one is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters a state map is made from, and arcs kept before compiling anew.
CHUNK_CHARS = 1 << 16
MAX_ARCS = 500_000
SPACE = "▁"
# A unit: a line feed, or spaces with the text up to the next space or line feed.
UNIT = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")


class StateMap(NamedTuple):
    """What a chunk does to the count; ``tail`` is None if the chunk has no safe cut."""

    head: str
    tokens: int
    tail: str | None


class Transducer(dict):
    """Units of text and the tokens each yields, compiled when first asked for."""

    def __init__(self, model_file: str, model: bytes) -> None:
        import sentencepiece

        super().__init__()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        inner = re.compile(f"[^{SPACE}]{SPACE}|.\n|\n.", re.S)
        pieces = map(self.library.id_to_piece, range(self.library.get_piece_size()))
        if any(inner.search(piece) for piece in pieces) or self.library.encode(" a", out_type=str)[0][0] != SPACE:
            raise ValueError(f"{model_file} merges across spaces or line feeds; its counts cannot be split there")
        # The library puts a space before every text; units are counted with one marker before them.
        self.marker = len(self.library.encode("\n")) - 1

    def __missing__(self, unit: str) -> int:
        self.compile([unit])
        return self[unit]

    def compile(self, units: list[str]) -> None:
        if len(self) >= MAX_ARCS:
            self.clear()
        # A lone space marker is what the library puts before an empty text, which has no tokens.
        tokens = self.library.encode([u[1:] if u[0] == SPACE else "\n" + u for u in units], num_threads=1)
        for unit, found in zip(units, tokens):
            self[unit] = max(1, len(found)) if unit[0] == SPACE else len(found) - self.marker - 1

    def read(self, chunk: str) -> StateMap:
        units = UNIT.findall(chunk)
        if len(units) < 2:
            return StateMap(chunk, 0, None)
        inner = units[1:-1]
        if new := [unit for unit in set(inner) if unit not in self]:
            self.compile(new)
        return StateMap(units[0], sum(map(self.__getitem__, inner)), units[-1])

    def compose(self, left: StateMap, right: StateMap) -> StateMap:
        if left.tail is None:
            joined = self.read(left.head + right.head)
            if joined.tail is None:
                return StateMap(joined.head, right.tokens, right.tail)
            if right.tail is None:
                return joined
            return StateMap(joined.head, joined.tokens + self[joined.tail] + right.tokens, right.tail)
        middle = self.read(left.tail + right.head)
        if middle.tail is None:
            if right.tail is None:
                return StateMap(left.head, left.tokens, middle.head)
            return StateMap(left.head, left.tokens + (self[middle.head] if middle.head else 0) + right.tokens,
                            right.tail)
        inner = left.tokens + self[middle.head] + middle.tokens
        if right.tail is None:
            return StateMap(left.head, inner, middle.tail)
        return StateMap(left.head, inner + self[middle.tail] + right.tokens, right.tail)

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        maps = [self.read(text[i:i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            pairs = [self.compose(*maps[i:i + 2]) for i in range(0, len(maps) - 1, 2)]
            maps = pairs + maps[len(pairs) * 2:]
        head, tokens, tail = maps[0]
        return self[head] + tokens + (self[tail] if tail else 0)


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, as the SentencePiece model in ``model_file`` splits it.

    ``model_file`` is read on the driver and sent to the tasks. Counts equal the
    library's without begin or end tokens; special strings inside a text are
    ordinary text. Returns, per row of ``docs``: the id (any type), ``n_bytes``
    and ``n_tokens``. Null and empty texts have none of either.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = Transducer(model_file, model.value)
        for texts in batches:
            yield pd.Series([transducer.count(text) for text in texts], dtype="int64")

    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    return docs.select(F.col(f"`{id_col}`"), F.octet_length(text).cast("long").alias("n_bytes"),
                       F.pandas_udf(count, "long")(text).alias("n_tokens"))
