"""File loads and exports: brute-force parsers and exact round trips."""

import collections
import csv
import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import marts
from starmart.sources import csv_lines, json_lines
from tests.conftest import canonical, sf_dir

FOLDERS = ["sf0.01", "odd"]
ORDER_COLS = [c for c, _ in csv_lines.ORDER_COLUMNS]


def brute_force_csv(rows):
    """Python's csv module applied file by file, with the load's rules."""
    files = collections.defaultdict(dict)
    for r in rows:
        files[r.file_name][r.line_no] = r.line
    staged, rejected = [], []
    for name, lines in files.items():
        header = next(csv.reader([lines[0]]))
        for no in sorted(k for k in lines if k > 0):
            fields = next(csv.reader([lines[no]]), [])
            rec = dict(zip(header, [None if f in csv_lines.NULL_TOKENS else f for f in fields]))
            reason = None
            if len(fields) != len(header):
                reason = "field_count"
            elif rec.get("quantity") is not None and not re.fullmatch(r"[+-]?\d+", rec["quantity"]):
                reason = "bad_quantity"
            elif any(rec.get(c) is not None
                     and not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", rec[c])
                     for c in ("unit_price", "total_price")):
                reason = "bad_price"
            elif rec.get("order_date") is not None:
                try:
                    ok = bool(re.fullmatch(r"\d{4}-\d{2}-\d{2}", rec["order_date"])) and \
                        dt.date.fromisoformat(rec["order_date"]) is not None
                except ValueError:
                    ok = False
                reason = None if ok else "bad_date"
            if reason:
                rejected.append((name, no, reason, lines[no]))
            else:
                staged.append(tuple(
                    (int(rec[c]) if c == "quantity" else float(rec[c]))
                    if rec.get(c) is not None and c in ("quantity", "unit_price", "total_price")
                    else rec.get(c) for c in ORDER_COLS))
    return staged, rejected


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_load_matches_python_csv(spark, folder):
    path = sf_dir(folder)
    lines = spark.read.parquet(f"{path}/order_export_lines.parquet")
    want_staged, want_rejected = brute_force_csv(lines.collect())
    staged = jobs.stage_orders_csv(spark, path).select(*ORDER_COLS)
    assert canonical(staged.collect()) == canonical(want_staged)
    assert canonical(jobs.order_csv_quarantine(spark, path).collect()) == canonical(want_rejected)
    # Staged plus quarantined lines are the data lines.
    assert len(want_staged) + len(want_rejected) == lines.where("line_no > 0").count()


def brute_force_json(rows):
    staged, rejected = [], []
    for r in rows:
        try:
            obj = json.loads(r.line.strip())
            if not isinstance(obj, dict):
                raise ValueError
        except ValueError:
            rejected.append((r.file_name, r.line_no, "not_json", r.line))
            continue
        if not isinstance(obj.get("customer_id"), str):
            rejected.append((r.file_name, r.line_no, "no_customer_id", r.line))
        elif not isinstance(obj.get("address"), dict):
            rejected.append((r.file_name, r.line_no, "no_address", r.line))
        else:
            def text(v):
                return None if v is None else v if isinstance(v, str) else json.dumps(v)
            addr = obj["address"]
            staged.append(tuple([text(obj.get(k)) for k in json_lines.CUSTOMER_FIELDS]
                                + [text(addr.get(k)) for k in
                                   ("street", "city", "state", "zip", "country")]))
    return staged, rejected


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_load_matches_python_json(spark, folder):
    path = sf_dir(folder)
    lines = spark.read.parquet(f"{path}/customer_json_lines.parquet")
    want_staged, want_rejected = brute_force_json(lines.collect())
    staged = jobs.stage_customers_json(spark, path).drop("ingested_at")
    assert canonical(staged.collect()) == canonical(want_staged)
    assert canonical(jobs.customer_json_quarantine(spark, path).collect()) == \
        canonical(want_rejected)


def test_csv_parsing_edge_cases(spark):
    # Made-up export lines covering quoting, null tokens and bad values.
    rows = [("f1", 0, "status,order_id,quantity,unit_price,total_price,order_date,extra"),
            ("f1", 1, '"done, ""ok""",A1,2,1.50,3.00,2024-02-29,x'),
            ("f1", 2, "NA,A2,two,1,1,2024-01-01,x"),
            ("f1", 3, "completed,A3,1,1,1,2024-02-30,x"),
            ("f1", 4, "completed,A4,1,1"),
            ("f1", 5, ",A5,,#N/A,<NA>,,"),
            ("f2", 0, "order_id,quantity")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    parsed = {r.line_no: r for r in csv_lines.parse_csv_lines(lines).collect()}
    assert parsed[1].status == 'done, "ok"' and parsed[1].reason is None
    assert parsed[1].customer_id is None and parsed[1].quantity == 2
    assert parsed[2].reason == "bad_quantity" and parsed[2].status is None
    assert parsed[3].reason == "bad_date"
    assert parsed[4].reason == "field_count"
    assert parsed[5].reason is None and parsed[5].unit_price is None
    assert len(parsed) == 5


def test_reload_keeps_schema_and_replaces_rows(spark, tmp_path):
    from starmart.sources.store import TableStore
    store = TableStore(spark, str(tmp_path / "wh"))
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    assert store.reload(first, "t") == 2
    assert store.reload(spark.createDataFrame([(3,)], "id long"), "t") == 1
    back = store.read("t")
    assert back.columns == ["id", "name"] and back.collect()[0].name is None
    with pytest.raises(ValueError):
        store.reload(spark.createDataFrame([(4, "x")], "id long, other string"), "t")
    assert store.read("t").count() == 1


def test_failed_keyed_write_keeps_previous_version(spark, tmp_path):
    from starmart.sources.store import TableRejected, TableStore
    store = TableStore(spark, str(tmp_path / "wh"))
    store.write(spark.createDataFrame([(1,), (2,)], "id long"), "t", key="id")
    with pytest.raises(TableRejected):
        store.write(spark.createDataFrame([(1,), (1,)], "id long"), "t", key="id")
    assert sorted(r.id for r in store.read("t").collect()) == [1, 2]


@pytest.mark.parametrize("folder", FOLDERS)
def test_sinks_round_trip(spark, folder):
    path = sf_dir(folder)
    fact = jobs.fact(spark, path)
    for back in (jobs.orders_jdbc_round_trip(spark, path), jobs.write_fact_by_date(spark, path)):
        assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0
    daily = marts.build_mart_daily_revenue(fact)
    back = jobs.export_marts_csv(spark, path)
    assert back.exceptAll(daily).count() == 0 and daily.exceptAll(back).count() == 0
    feed = spark.read.parquet(f"{path}/order_feed.parquet")
    back = jobs.reload_staging_tables(spark, path)
    assert back.count() == feed.count() and back.exceptAll(feed).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_nested_json_flattens_back_to_dimension(spark, folder):
    path = sf_dir(folder)
    dim = jobs.dim_customers(spark, path)
    back = jobs.export_customers_nested_json(spark, path)
    flat = back.select("customer_id", "full_name", "email", "phone",
                       *[F.col("address")[n].alias(f"address_{n}")
                         for n in ("street", "city", "state", "zip", "country")],
                       F.col("customer_since").cast("timestamp_ntz").alias("customer_since"))
    want = dim.drop("ingested_at")
    assert flat.exceptAll(want).count() == 0 and want.exceptAll(flat).count() == 0


def test_json_array_file(spark, tmp_path):
    from starmart.sources import json_lines as jl
    # Made-up customer export: an indented array, a numeric-looking zip kept as text.
    good = tmp_path / "good"
    good.mkdir()
    (good / "customers.json").write_text(
        '[\n  {"customer_id": "c1", "name": "Ann", "email": "a@x.com", "phone": "555",\n'
        '   "address": {"street": "1 Main", "city": "T", "state": "NY", "zip": "01234",\n'
        '               "country": "US", "extra": 1}, "created_at": "2023-01-01T00:00:00"},\n'
        '  {"customer_id": "c2", "name": "Bo", "address": {"city": "U"}, "other": true}\n]\n')
    rows = {r.customer_id: r for r in
            jl.read_customer_json_arrays(spark, str(good), "2024-01-01T06:00:00Z").collect()}
    assert rows["c1"].address_zip == "01234" and rows["c1"].address_country == "US"
    assert rows["c2"].address_city == "U" and rows["c2"].address_zip is None
    assert rows["c2"].email is None
    no_address = tmp_path / "no_address"
    no_address.mkdir()
    (no_address / "c.json").write_text('[{"customer_id": "c3", "name": "Cy"}]')
    with pytest.raises(Exception, match="without address"):
        jl.read_customer_json_arrays(spark, str(no_address), "2024-01-01T06:00:00Z").collect()
    truncated = tmp_path / "truncated"
    truncated.mkdir()
    (truncated / "c.json").write_text('[{"customer_id": "c4", "address": {"city": "V"}')
    with pytest.raises(Exception):
        jl.read_customer_json_arrays(spark, str(truncated), "2024-01-01T06:00:00Z").collect()


def test_array_elements_are_staged_or_quarantined(spark):
    from starmart.sources import json_lines as jl
    # Made-up file contents: one array over several lines, and files that are not one array.
    text = ('[\n {"customer_id": "c1",\n  "address": {"zip": 1234}, "name": " Zoë "},\n 7, null,\n'
            ' {"customer_id": 5, "address": {}}, {"customer_id": "c2", "address": null}\n]\n')
    files = spark.createDataFrame([("a.json", text, 1), ("b.json", "[]", 2)],
                                  "file_name string, text string, load int")
    rows = jl.parse_customer_arrays(files).orderBy("line_no").collect()
    assert [r.reason for r in rows] == [None, "not_json", "not_json", "no_customer_id", "no_address"]
    assert (rows[0].name, rows[0].address_zip, rows[0].load) == (" Zoë ", "1234", 1)
    for broken in ('[{"customer_id": "c1"}', "[] []", "[1], [2]", '{"customer_id": "c1"}', ""):
        bad = spark.createDataFrame([("c.json", broken)], "file_name string, text string")
        with pytest.raises(Exception):
            jl.parse_customer_arrays(bad).collect()


def test_external_staging_is_registered_without_copying(spark, tmp_path):
    from starmart.sources.store import TableStore
    path = f"{sf_dir('sf0.001')}/order_feed.parquet"
    store = TableStore(spark, str(tmp_path / "wh"))
    rows = store.register_external("stg_orders", path)
    assert rows == spark.read.parquet(path).count()
    assert store.read("stg_orders").inputFiles() == spark.read.parquet(path).inputFiles()
    assert not (tmp_path / "wh" / "stg_orders" / "versions").exists()


def test_field_of_many_doubled_quotes_loads(spark):
    # A made-up line whose last field holds 100,000 quotes.
    quotes = '"' * 100_000
    line = f'O1,C1,P1,1,2.0,2.0,2024-01-01,"{quotes * 2}"'
    fields = spark.createDataFrame([(line,)], "line string").select(csv_lines.split_fields(F.col("line")).alias("f")).first().f
    assert len(fields) == 8 and fields[-1] == f'"{quotes * 2}"'
