"""Staging loads from raw files: CSV order exports, JSON Lines sign-ups, workbooks.

Each load parses its files on the executors, splits accepted rows from
rejected ones (with a reason, for the quarantine), stamps the accepted rows
with the load instant and replaces the staging table through the table
store, so a repeated load never doubles rows.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources import csv_lines, csv_records, json_lines, workbooks
from starmart.schemas import ADDRESS_FIELDS
from starmart.session import stored
from starmart.sources.store import TableStore

log = logging.getLogger(__name__)

# Catalogue sheets read from each workbook and their columns.
CATALOG_SHEETS = ("US", "EU")
CATALOG_COLUMNS = ["product_id", "name", "category", "unit_price", "stock_quantity", "supplier"]
CATALOG_TYPES = {"unit_price": "double", "stock_quantity": "bigint"}


def load_instant(ingested_at=None):
    """The instant stamped on a load: the given one, or now (UTC)."""
    if ingested_at is None:
        return dt.datetime.now(dt.timezone.utc).isoformat()
    return ingested_at


def stage_orders_csv(lines: DataFrame, ingested_at=None) -> tuple[DataFrame, DataFrame]:
    """Order export lines to ``(staged rows, quarantined lines)``, stamped with one instant."""
    ingested_at = load_instant(ingested_at)
    parsed = csv_lines.parse_csv_lines(lines)
    return (csv_lines.staged_rows(parsed, ingested_at), csv_lines.quarantined_rows(parsed))


def stage_orders_csv_files(spark: SparkSession, path: str, ingested_at=None) -> tuple[DataFrame, DataFrame]:
    """Order CSV files of any size, quoted line breaks included, to ``(staged rows, quarantined records)``.

    The parsed records are stored once in the shared folder, so that both results come from one pass.
    """
    ingested_at = load_instant(ingested_at)
    records, headers = csv_records.read_csv_records(spark, path)
    parsed = csv_lines.parse_csv_lines(records, headers=headers)
    # Only rejected records are shown as they were.
    parsed = stored(parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))), "parsed-records")
    return (csv_lines.staged_rows(parsed, ingested_at), csv_lines.quarantined_rows(parsed))


def stage_customers_json(lines: DataFrame, ingested_at=None) -> tuple[DataFrame, DataFrame]:
    """Customer JSON lines to ``(staged flat rows, quarantined lines)``, stamped with one instant."""
    ingested_at = load_instant(ingested_at)
    parsed = json_lines.parse_customer_lines(lines)
    return (json_lines.staged_customers(parsed, ingested_at),
            json_lines.quarantined_customers(parsed))


def stage_customers_json_arrays(spark: SparkSession, path: str,
                                manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Files of one JSON array each to ``(staged flat rows, quarantined elements)``.

    ``manifest`` gives each file's load instant as ``(file_name, ingested_at)``,
    ``file_name`` being its full path; a file it lacks fails the load.
    """
    files = json_lines.read_whole_files(spark, path).join(manifest, "file_name", "left").withColumn(
        "ingested_at", F.coalesce("ingested_at", F.raise_error(
            F.concat(F.lit("no load instant for "), F.col("file_name"))).cast("timestamp")))
    parsed = json_lines.parse_customer_arrays(files)
    return (json_lines.staged_customers(parsed, F.col("ingested_at")),
            json_lines.quarantined_customers(parsed))


def stage_products_workbooks(spark: SparkSession, path: str, manifest: DataFrame,
                             sheets=CATALOG_SHEETS) -> DataFrame:
    """Catalogue rows from the named sheets of every workbook under ``path``.

    ``manifest`` gives each workbook's load instant as ``(file_name,
    ingested_at)``, ``file_name`` being the file's base name. Rows keep their
    text unchanged; ``region`` is the sheet name.
    """
    rows = workbooks.read_workbook_sheets(spark, path, sheets, CATALOG_COLUMNS)
    typed = workbooks.type_columns(rows, CATALOG_TYPES)
    base = F.element_at(F.split(F.col("file_name"), "/"), -1)
    return (typed.withColumn("file_name", base).join(manifest, "file_name")
            .select(*CATALOG_COLUMNS, F.col("sheet").alias("region"), "ingested_at"))


def nest_address(flat_customers: DataFrame) -> DataFrame:
    """Flat staged customer rows in the customer feed's shape (address as a struct)."""
    address = F.struct(*[F.col(f"address_{n}").alias(n) for n in ADDRESS_FIELDS])
    return flat_customers.select("customer_id", "name", "email", "phone",
                                 address.alias("address"), "created_at", "ingested_at")


def load_to_staging(store: TableStore, rows: DataFrame, table: str,
                    rejected: DataFrame | None = None, run_id: str | None = None) -> int:
    """Replace ``table`` with ``rows`` keeping its schema; returns the loaded row count.

    Rejected input goes to a table of its own, ``quarantine_`` and the staged name.
    """
    if rejected is not None:
        store.write(rejected, table.replace("stg_", "quarantine_"), run_id=run_id)
    count = store.reload(rows, table, run_id)
    log.info("staged %d rows in %s", count, table)
    return count
