"""Finding credentials in texts with a trigram index.

Most rules can only match where certain three-letter strings occur. Each rule's
pattern is turned into a Boolean query over such trigrams, the trigrams of all
rules are looked up in all texts, and the resulting lists of documents are
intersected. Only the documents that are left are searched with the pattern
itself. A rule without mandatory trigrams is searched for everywhere.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from re import _constants as tree  # the standard parser of regular expressions
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REDACTED = "[SECRET]"
# Strings that one part of a pattern is spelled out into before it counts as unknown.
MAX_STRINGS = 64


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the group that must have a least number of characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Published token formats and key blocks.
MORE_RULES = (
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def _strings(items) -> tuple[set[str] | None, list[set[str]]]:
    """All strings a part of a pattern can match, if few, and sets of which one string each must occur."""
    now, needed, exact = {""}, [], True
    for kind, value in items:
        found, inner = None, []
        if kind is tree.LITERAL:
            found = {chr(value)}
        elif kind is tree.IN and all(op is tree.LITERAL for op, _ in value):
            found = {chr(c) for _, c in value}
        elif kind is tree.SUBPATTERN:
            found, inner = _strings(value[3])
        elif kind is tree.BRANCH:
            options = [_strings(option)[0] for option in value[1]]
            found = None if None in options else set().union(*options)
        elif kind is tree.MAX_REPEAT:
            low, high, part = value
            if low == 0 and high == 1 and len(part) == 1 and part[0][0] is tree.LITERAL:
                found = {"", chr(part[0][1])}
            elif low:
                inner = _strings(part)[1]
        needed += inner
        if found is None or len(now) * len(found) > MAX_STRINGS:
            needed.append(now)
            now, exact = {""}, False
        else:
            now = {a + b for a, b in product(now, found)}
    return (now, needed) if exact else (None, [*needed, now])


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """Trigrams every match holds, in lower case: all parts, in each any option, of that all trigrams.

    Empty if the pattern has no mandatory trigrams.
    """
    exact, needed = _strings(_parser.parse(pattern))
    query = []
    for options in [*needed, *([exact] if exact else [])]:
        if min(map(len, options)) >= 3:
            low = {option.lower() for option in options}
            query.append(sorted(sorted({o[i:i + 3] for i in range(len(o) - 2)}) for o in low))
    return query


def _matches(text: Column, rule: Rule, order: int) -> Column:
    """The places of a rule's matches in a text, leftmost first and not overlapping."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    between = F.split(text, rule.pattern, -1)
    parts = F.arrays_zip(between.alias("gap"), found.alias("match"), value.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind_order:int,end:int,kind:string>>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= rule.least, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.when(F.rlike(text, F.lit(rule.pattern)), F.aggregate(parts, start, step)["spans"]).otherwise(start["spans"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: Sequence[Rule] = BASE_RULES + MORE_RULES, spans_col: str = "spans") -> DataFrame:
    """``docs`` with the secrets in each whole text, as an array ordered by place.

    Each has ``start`` and ``end`` (characters, end exclusive), ``kind`` and
    ``kind_order``, the rule's number. Matches of one rule never overlap, those of
    different rules may. Null and empty texts have none. Repeated and null ids do
    no harm. A column of the name ``spans_col`` is replaced.
    """
    queries = {number: query for number, rule in enumerate(rules) if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for part in query for option in part for t in option})
    text = F.col(f"`{text_col}`").cast("string")
    entry = F.xxhash64(F.col(f"`{id_col}`"), text)
    # Names of the index's own columns that no column of docs has.
    tail = "_" * (1 + max(map(len, docs.columns)))
    entry_col, rules_col = f"entry{tail}", f"rules{tail}"

    # The inverted index: for each trigram of the rules, the documents that hold it.
    postings = (docs.select(entry.alias("entry"), F.lower(text).alias("low")).where("low is not null")
                .select("entry", F.explode(F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("low"), t)))
                        .alias("trigram")))
    held = {t: F.bool_or(F.col("trigram") == t) for t in trigrams}

    def wanted(query) -> Column:
        parts = [_any([_all([held[t] for t in option]) for option in part]) for part in query]
        return _all(parts)

    numbers = list(queries)
    candidates = (postings.groupBy("entry").agg(F.array_compact(F.array(
        *[F.when(wanted(queries[n]), F.lit(n)) for n in numbers])).alias(rules_col))
        .where(F.size(rules_col) > 0))
    checked = docs.withColumn(entry_col, entry).join(candidates.withColumnRenamed("entry", entry_col), entry_col, "left")
    none = F.array().cast("array<struct<start:int,kind_order:int,end:int,kind:string>>")
    spans = [F.when(F.array_contains(rules_col, n) if n in queries else text.isNotNull(), _matches(text, rule, n))
             .otherwise(none) for n, rule in enumerate(rules)]
    return checked.withColumn(spans_col, F.array_sort(F.flatten(F.array(*spans)))).drop(entry_col, rules_col)


def _all(conditions: list[Column]) -> Column:
    out = conditions[0]
    for condition in conditions[1:]:
        out = out & condition
    return out


def _any(conditions: list[Column]) -> Column:
    out = conditions[0]
    for condition in conditions[1:]:
        out = out | condition
    return out


def redacted(text: Column, spans: Column) -> Column:
    """The text with every secret replaced by a marker; secrets that overlap become one."""
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] >= state["at"], F.struct(
            span["end"].alias("at"), F.array_append(state["parts"], gap).alias("parts"))).otherwise(F.struct(
                F.greatest(state["at"], span["end"]).alias("at"), state["parts"].alias("parts")))

    def finish(state: Column) -> Column:
        rest = F.substring(text, state["at"] + 1, F.length(text))
        return F.array_join(F.array_append(state["parts"], rest), REDACTED)

    return F.when(F.size(spans) > 0, F.aggregate(spans, nothing, step, finish)).otherwise(text)
