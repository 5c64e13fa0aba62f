"""JSON Lines customer sign-ups: parse, validate, flatten the address, quarantine.

Lines are parsed into Spark's variant type (``try_parse_json``), which
keeps every value's JSON type, so a line can be checked for being one
object, for a string ``customer_id`` and for an object ``address`` without
a fixed schema. Field values are then read as text; a numeric zip becomes
its decimal text. All of it is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

from starmart.schemas import ADDRESS, ADDRESS_FIELDS

# Top-level text fields copied from each record.
CUSTOMER_FIELDS = ["customer_id", "name", "email", "phone", "created_at"]


def _kind(value: Column) -> Column:
    """The JSON type of a variant value: OBJECT<...>, STRING, BIGINT, VOID (null), ..."""
    return F.call_function("schema_of_variant", value)


def _get(v: Column, path: str, type_name: str = "string") -> Column:
    return F.call_function("try_variant_get", v, F.lit(path), F.lit(type_name))


def _member(v: Column, path: str) -> Column:
    return F.call_function("try_variant_get", v, F.lit(path), F.lit("variant"))


def parse_customer_lines(lines: DataFrame) -> DataFrame:
    """One row per input line: the flattened fields and ``reason`` (null when staged).

    Reasons, first that applies: 'not_json' (not one complete JSON object
    once outer white space is ignored), 'no_customer_id' (absent, null or not
    a string), 'no_address' (absent, null or not an object).
    """
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    parsed = lines.withColumn("_text", text).withColumn("_v", F.call_function("try_parse_json", text))
    return _flattened(parsed, F.col("_text").startswith("{") & F.col("_text").endswith("}"))


def parse_customer_arrays(files: DataFrame) -> DataFrame:
    """One row per element of the JSON arrays in ``files``, as ``parse_customer_lines`` gives them.

    ``files`` has ``file_name`` and the whole ``text`` of each file; its other
    columns are kept. ``line_no`` is the element's place in its array, from 0, and
    ``line`` its JSON text. A file that is not one complete array is an error.
    """
    # Inside brackets, a second value after the array is a second element, not a silent rest.
    outer = F.call_function("parse_json", F.concat(F.lit("["), F.col("text"), F.lit("]")))
    whole = (F.coalesce(_kind(_member(F.col("_outer"), "$[0]")).startswith("ARRAY"), F.lit(False))
             & _member(F.col("_outer"), "$[1]").isNull())
    elements = F.when(whole, _get(F.col("_outer"), "$[0]", "array<variant>")).otherwise(
        F.raise_error(F.concat(F.lit("not one JSON array: "), F.col("file_name"))))
    others = [c for c in files.columns if c not in ("file_name", "text")]
    rows = (files.withColumn("_outer", outer)
            .select("file_name", *others, F.posexplode(elements).alias("line_no", "_v"))
            .withColumn("line", F.to_json("_v")))
    return _flattened(rows, F.lit(True), others)


def _flattened(parsed: DataFrame, whole: Column, others: list[str] | None = None) -> DataFrame:
    is_object = whole & F.col("_v").isNotNull() & _kind(F.col("_v")).startswith("OBJECT")
    cid_kind = _kind(_member(F.col("_v"), "$.customer_id"))
    addr_kind = _kind(_member(F.col("_v"), "$.address"))
    reason = (F.when(~F.coalesce(is_object, F.lit(False)), "not_json")
              .when(F.coalesce(cid_kind, F.lit("")) != "STRING", "no_customer_id")
              .when(~F.coalesce(addr_kind.startswith("OBJECT"), F.lit(False)), "no_address"))
    fields = [_get(F.col("_v"), f"$.{name}").alias(name) for name in CUSTOMER_FIELDS]
    address = [_get(F.col("_v"), f"$.address.{name}").alias(f"address_{name}")
               for name in ADDRESS_FIELDS]
    return parsed.select("file_name", "line_no", "line", *(others or []), *fields, *address,
                         reason.alias("reason"))


def staged_customers(parsed: DataFrame, ingested_at) -> DataFrame:
    """Accepted records in the flat customer staging shape, stamped with the load instant.

    ``ingested_at`` is an instant, or a column of ``parsed`` where each file has its own.
    """
    instant = ingested_at if isinstance(ingested_at, Column) else F.lit(ingested_at)
    return (parsed.where(F.col("reason").isNull())
            .select(*CUSTOMER_FIELDS, *[f"address_{n}" for n in ADDRESS_FIELDS],
                    instant.cast("timestamp").alias("ingested_at")))


def quarantined_customers(parsed: DataFrame) -> DataFrame:
    """Rejected lines with file, line number, reason and raw text."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "line"))


# One customer record as exported: text fields and a nested address.
CUSTOMER_RECORD = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("customer_id", "name", "email", "phone")]
    + [T.StructField("address", ADDRESS), T.StructField("created_at", T.StringType())])


def read_customer_json_arrays(spark, path: str, ingested_at) -> DataFrame:
    """Customer records from JSON files that each hold one array of objects.

    Read with a fixed schema in fail-fast mode, so a truncated or malformed
    file stops the load instead of yielding rows of nulls. A record without
    an address is an error; absent address fields are null and undeclared
    fields are ignored. Each file is parsed by one task (an array cannot be
    split), so large exports are better delivered as JSON Lines.
    """
    records = (spark.read.schema(CUSTOMER_RECORD).option("multiLine", "true")
               .option("mode", "FAILFAST").json(path))
    addr = F.col("address")
    checked = F.when(addr.isNull(), F.raise_error(
        F.concat(F.lit("customer record without address: "),
                 F.coalesce(F.col("customer_id"), F.lit("(no id)"))))).otherwise(addr)
    return records.select(
        *CUSTOMER_FIELDS[:4], "created_at", checked.alias("_addr")).select(
        *CUSTOMER_FIELDS, *[F.col("_addr")[n].alias(f"address_{n}") for n in ADDRESS_FIELDS],
        F.lit(ingested_at).cast("timestamp").alias("ingested_at"))


def read_whole_files(spark, path: str) -> DataFrame:
    """``(file_name, text)`` of the files under ``path``; each is read whole by one task."""
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("text")))


def read_json_lines(spark, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` for the JSON Lines files under ``path``."""
    from starmart.sources.csv_lines import read_text_lines
    return read_text_lines(spark, path)
