"""CSV records with line breaks inside quotes, wherever the file is cut."""

import csv
import random

import pytest

from starmart.sources.csv_records import read_csv_records


@pytest.fixture(params=["64", "1000", "128m"])
def block_size(spark, request):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    spark.conf.set(names[0], request.param)
    spark.conf.set(names[1], "0")
    yield request.param
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def _records(spark, path):
    records, headers = read_csv_records(spark, str(path))
    rows = sorted((r.file_name, r.line_no, r.line) for r in records.collect())
    assert sorted((h.file_name, h.line_no, h.line) for h in headers.collect()) == [r for r in rows if r[1] == 0]
    return [(no, line) for _, no, line in rows]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_equal_those_of_the_csv_module(spark, tmp_path, block_size, end):
    rng = random.Random(3)
    # Made-up fields, among them some that look like the end or start of a quoted one.
    fields = ["", "a", 'say ""hi""', "x,y", "one\ntwo", "\n", '"",""', "\n\n,", "plain text", '""\n""']
    lines = ["id,a,b"]
    for i in range(150):
        picked = [rng.choice(fields) for _ in range(2)]
        lines.append(",".join([str(i), *(f'"{f}"' if set(f) & set('",\n') or rng.random() < 0.2 else f for f in picked)]))
    path = tmp_path / "orders.csv"
    path.write_bytes((end.join(lines) + end).encode())
    got = _records(spark, path)
    assert [line for _, line in got] == lines
    starts = [sum(line.count("\n") + 1 for line in lines[:i]) for i in range(len(lines))]
    assert [no for no, _ in got] == starts
    with open(path, newline="") as f:
        assert len(list(csv.reader(f))) == len(got)


def test_stray_and_unclosed_quotes(spark, tmp_path, block_size):
    lines = ["id,size", '1,5" wide', "2,b", '3,"never closed', "4,d", "5,e"]
    path = tmp_path / "orders.csv"
    path.write_text("\n".join(lines))
    assert _records(spark, path) == list(enumerate(lines))


def test_only_incomplete_records_are_shuffled(spark, tmp_path):
    path = tmp_path / "orders.csv"
    path.write_text('h\n"1\n2"\n3')
    records, _ = read_csv_records(spark, str(path))
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_empty_file_and_several_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("")
    (tmp_path / "b.csv").write_text('h\n"1\n2"\n')
    (tmp_path / "c.csv").write_text("h\n3")
    assert _records(spark, tmp_path) == [(0, "h"), (1, '"1\n2"'), (0, "h"), (1, "3")]
