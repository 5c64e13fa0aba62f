"""CSV exports as lines: header binding by name, typing rules and quarantine.

Exports come as text lines ``(file_name, line_no, line)``; line 0 of each
file is its header. Splitting a line into fields, unquoting and null-token
mapping are built-in regex and array expressions, so parsing runs in the
JVM. Each file's header is joined to its data lines by file name (one header
row per file), and every order column is taken from the position its name
has in that header, so files may order their columns freely or add others.

A data line is staged when its field count equals its header's and its
typed fields parse; otherwise it is quarantined with the first reason that
applies. Staged plus quarantined lines are exactly the data lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The order export columns and the Spark type each is cast to.
ORDER_COLUMNS = [("order_id", "string"), ("customer_id", "string"), ("product_id", "string"),
                 ("quantity", "bigint"), ("unit_price", "double"), ("total_price", "double"),
                 ("order_date", "string"), ("status", "string")]
# Field values read as null (after unquoting).
NULL_TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "#N/A", "#NA", "<NA>"]

# Headers of all files are sent to every task up to this size.
MOST_HEADER_BYTES = 8 << 20

# One field after a comma: a quoted field ("" escapes a quote) or unquoted text.
# Possessive groups keep no way back, so the number of quotes in a field is unbounded.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'
_WHOLE = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of the text files under ``path``.

    Each file is read whole (one task per file) so that its lines can be
    numbered; line breaks are LF or CRLF, and a final line break does not
    start an extra line.
    """
    parts = F.split(F.col("value"), r"\r?\n")
    parts = F.when(F.element_at(parts, -1) == "",
                   F.slice(parts, F.lit(1), F.size(parts) - 1)).otherwise(parts)
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file_name"), parts.alias("lines"))
    return files.select("file_name", F.posexplode("lines").alias("line_no", "line")) \
                .withColumn("line_no", F.col("line_no").cast("long"))


def split_fields(line: Column) -> Column:
    """The raw fields of a CSV line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and turn doubled quotes into one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def clean_fields(line: Column) -> Column:
    """Fields unquoted, null tokens mapped to null."""
    return F.transform(F.transform(split_fields(line), unquote), lambda f: F.when(~f.isin(NULL_TOKENS), f))


def _sent_if_small(headers: DataFrame) -> DataFrame:
    """``headers``, marked to be sent to every task if their text is small.

    Otherwise the lines would be shuffled by file name, and those of a large file share one.
    """
    size = headers.agg(F.sum(F.octet_length("file_name") + F.octet_length("line"))).first()[0]
    return F.broadcast(headers) if (size or 0) <= MOST_HEADER_BYTES else headers


def parse_csv_lines(lines: DataFrame, columns: Sequence[tuple[str, str]] = ORDER_COLUMNS,
                    headers: DataFrame | None = None) -> DataFrame:
    """Parse header-bound CSV lines; one row per data line with ``reason`` null when staged.

    ``headers`` are the lines numbered 0, if they can be had without searching ``lines``.
    Output columns: file_name, line_no, line, the typed ``columns`` and
    ``reason`` ('field_count', 'bad_quantity', 'bad_price', 'bad_date').
    """
    if headers is None:
        headers = lines.where(F.col("line_no") == 0)
    header = F.transform(split_fields(F.col("line")), unquote)
    headers = (_sent_if_small(headers.select("file_name", "line"))
               .select("file_name", header.alias("_header"))
               .select("file_name", F.size("_header").alias("_width"),
                       *[F.array_position("_header", F.lit(n)).cast("int").alias(f"_{n}_at") for n, _ in columns]))
    data = (lines.where(F.col("line_no") > 0)
            .join(headers, "file_name", "left")
            .withColumn("_fields", clean_fields(F.col("line"))))
    # The checks and casts use a field several times, so it is looked up before, once a line.
    raw = data.select(
        "file_name", "line_no", "line",
        (F.col("_width").isNull() | (F.size("_fields") != F.col("_width"))).alias("_bad_count"),
        *[F.when(F.col(f"_{n}_at") > 0, F.try_element_at("_fields", F.col(f"_{n}_at"))).alias(n) for n, _ in columns])

    def fails(name: str, pattern: str) -> Column:
        return F.col(name).isNotNull() & ~F.col(name).rlike(pattern)

    bad_date = fails("order_date", _ISO_DATE) | (
        F.col("order_date").isNotNull() & F.try_to_date("order_date", "yyyy-MM-dd").isNull())
    reason = (F.when(F.col("_bad_count"), "field_count")
              .when(fails("quantity", _WHOLE), "bad_quantity")
              .when(fails("unit_price", _DECIMAL) | fails("total_price", _DECIMAL), "bad_price")
              .when(bad_date, "bad_date"))
    typed = [F.col(n).try_cast(t).alias(n) if t != "string" else F.col(n) for n, t in columns]
    return raw.select("file_name", "line_no", "line", *typed, reason.alias("reason"))


def staged_rows(parsed: DataFrame, ingested_at, columns=ORDER_COLUMNS) -> DataFrame:
    """Lines that passed, typed, stamped with the load instant ``ingested_at``."""
    return (parsed.where(F.col("reason").isNull())
            .select(*[n for n, _ in columns],
                    F.lit(ingested_at).cast("timestamp").alias("ingested_at")))


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Rejected lines with file, line number, reason and raw text."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "line"))
