"""CSV files of any size read by many tasks, although quoted fields hold line breaks.

Spark cuts a large text file into blocks at line breaks. A task that starts in the
middle can't know whether its first line continues a quoted field, nor which line of the
file it is. So the lines are stored in chunks of text, each described by what it does in both
cases: is a quoted field open after it, if none was open before, and if one was? Such
descriptions can be chained over the chunks of a file. That gives every chunk its state and
line number, and each is then cut into records by itself. Only records that
reach over the end of a chunk are put together from their pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.ranking import materialize
from starmart.session import stored

# Characters after which a chunk ends with its line.
CHUNK_LENGTH = 1 << 18

# A field, and what a quoted one begins with. They are read without ways back, so the number of
# fields and quotes is unbounded.
_OPEN = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:{_OPEN}"[^,\n]*+|[^",\n][^,\n]*+|)'
_RECORD = rf"(?:{_FIELD},)*+{_FIELD}\n"
# Text that ends inside a quoted field: whole fields, then a quote that nothing closes.
_LEFT_OPEN = rf"^(?:{_FIELD}[,\n])*+{_OPEN}\z"

_PIECES = T.ArrayType(T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType()),
                                    T.StructField("begun", T.LongType())]))


def _odd(*parts: Column) -> Column:
    return F.pmod(sum(parts[1:], parts[0]), F.lit(2)).cast("int")


def _chain(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Turn what each row does (``closed``, ``opened``) into what all rows up to it do.

    The columns hold 1 if a field is open afterwards, given that none was open at first
    (``closed``) or that one was (``opened``).
    """
    so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    swaps = F.sum(F.when((F.col("closed") == 1) & (F.col("opened") == 0), 1).otherwise(0)).over(so_far)
    rows = rows.withColumn("_swaps", swaps)
    # A row that ends alike in both cases settles the state; later swaps turn it over.
    settled = F.last(F.when(F.col("closed") == F.col("opened"), _odd(F.col("closed"), F.col("_swaps"))),
                     ignorenulls=True).over(so_far)
    return (rows.withColumn("_settled", settled)
            .withColumn("closed", _odd(F.coalesce("_settled", F.lit(0)), F.col("_swaps")))
            .withColumn("opened", _odd(F.coalesce("_settled", F.lit(1)), F.col("_swaps")))
            .drop("_swaps", "_settled"))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive lines of one block as a row, with their number and the chunk's place."""
    place = 0
    for batch in batches:
        rows, block, lines, length = [], None, [], 0
        for *origin, line in zip(*(column.to_pylist() for column in batch.columns)):
            if lines and (origin != block or length >= CHUNK_LENGTH):
                rows.append((*block, place + len(rows), len(lines), "\n".join(lines)))
                lines, length = [], 0
            block = origin
            lines.append(line)
            length += len(line)
        if lines:
            rows.append((*block, place + len(rows), len(lines), "\n".join(lines)))
            place += len(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.string(), *[pa.int64()] * 3, pa.string()))],
                ["file_name", "block", "chunk", "lines", "text"])


@F.udf(_PIECES, useArrow=False)
def _cut(text: str, line_no: int, inside: int, begun: int, number: int, unclosed_from: int | None,
         incomplete: bool) -> list[tuple]:
    """The whole records of a chunk, or its pieces of ``incomplete`` ones with the chunk in which each began.

    Lines after the last complete record of a file, from chunk ``unclosed_from`` on, stand alone.
    """
    found, at = [], 0
    if unclosed_from is None or number <= unclosed_from:
        whole = re.compile(_RECORD)
        # A quote in front puts the text into the field that is open at its beginning.
        text = '"' * inside + text + "\n"
        while record := whole.match(text, at):
            first = bool(inside and not at)
            if first == incomplete:
                found.append((line_no, text[at + first:record.end() - 1], begun))
            line_no += text.count("\n", at, record.end())
            at = record.end()
        if at == len(text):
            return found
        text = text[at + (inside if not at else 0):-1]
        if unclosed_from is None:
            return [*found, (line_no, text, begun if inside and not at else number)] if incomplete else found
    return found if incomplete else found + [(line_no + i, line, begun) for i, line in enumerate(text.split("\n"))]


def read_csv_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Records ``(file_name, line_no, line)`` of the CSV files under ``path``, and their headers.

    ``line_no`` is the number of a record's first line, 0 for the header, which must be a single
    line. Only a line break (LF or CRLF) outside quotes ends a record. Where a quote is never
    closed, each line from there to the file's end is a record of its own. The headers
    are the rows with ``line_no`` 0, found without reading records. The text is stored once in
    the shared folder: another read could cut the files elsewhere.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"), "value")
    text, inside = F.col("text"), F.concat(F.lit('"'), "text")
    chunks = stored(
        lines.mapInArrow(_chunks, "file_name string, block long, chunk long, lines long, text string").select(
            "*", text.rlike(_LEFT_OPEN).cast("int").alias("closed"), inside.rlike(_LEFT_OPEN).cast("int").alias("opened"),
            F.concat(text, F.lit("\n")).rlike(f"^{_RECORD}").alias("closed_ends"),
            F.concat(inside, F.lit("\n")).rlike(f"^{_RECORD}").alias("opened_ends")), "csv-text")

    # One small row per chunk, so those of a file fit into one task and all can be sent to every task.
    order = ["block", "chunk"]
    by_place = Window.partitionBy("file_name").orderBy(*order)
    earlier = by_place.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = by_place.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last_end = F.when(F.col("ends"), F.col("number"))
    last_start = F.when(F.col("ends") | (F.col("inside") == 0), F.col("number"))
    places = (_chain(chunks.drop("text"), ["file_name"], order)
              .withColumn("inside", F.lag("closed", 1, 0).over(by_place))
              .withColumn("number", F.row_number().over(by_place).cast("long"))
              .withColumn("ends", F.when(F.col("inside") == 1, F.col("opened_ends")).otherwise(F.col("closed_ends")))
              .select("file_name", *order, "inside", "number",
                      F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("first_line"),
                      F.coalesce(F.max(last_start).over(earlier), F.lit(1)).alias("begun"),
                      F.when(F.last("closed").over(everywhere) == 1, F.coalesce(F.max(last_end).over(everywhere), F.lit(0)))
                      .alias("unclosed_from")))
    placed = chunks.select("file_name", *order, "text").join(F.broadcast(materialize(places)), ["file_name", *order])
    # A file's first line is in its first block, so the text of other blocks isn't read for it.
    headers = placed.where("block = 0 AND first_line = 0").select(
        "file_name", F.lit(0).cast("long").alias("line_no"), _without_return(F.substring_index("text", "\n", 1)).alias("line"))

    def cut(incomplete: bool) -> DataFrame:
        return placed.select("file_name", F.inline(_cut(
            "text", "first_line", "inside", "begun", "number", "unclosed_from", F.lit(incomplete))))

    whole = cut(incomplete=False).select("file_name", "line_no", _without_return(F.col("line")).alias("line"))
    pieces = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    joined = (cut(incomplete=True).groupBy("file_name", "begun")
              .agg(F.min("line_no").alias("line_no"), pieces.alias("pieces"))
              .select("file_name", "line_no", _without_return(F.array_join("pieces.line", "\n")).alias("line")))
    return whole.unionByName(joined), headers


def _without_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
