"""Feeds, document store and publishing: round trips on rows built here. The listing
values are made up and include nulls, empty strings, quotes, commas, line breaks and
surrounding spaces."""

import pytest

from rowhouse.schema import RAW_FIELDS, RAW_SCHEMA
from rowhouse.sinks import files
from rowhouse.sinks.publish import publish_tables
from rowhouse.sources import feeds

ODD_VALUES = [None, "", " lead and trail ", 'say "hi", ok', "line1\r\nline2\nline3", "Đường 5, Phường 1", "🔥", ","]


def odd_rows():
    rows = []
    for i in range(len(ODD_VALUES) * 2):
        rows.append(tuple(ODD_VALUES[(i + j) % len(ODD_VALUES)] for j in range(len(RAW_FIELDS))))
    return rows


def test_parse_csv_body_quoting():
    body = 'a,b,c\r\n1,,""\r\n"x, ""y""","multi\r\nline", z \r\n'
    assert feeds.parse_csv_body(body) == [["1", None, ""], ['x, "y"', "multi\r\nline", " z "]]


def test_csv_and_json_feeds_round_trip(spark, tmp_path):
    df = spark.createDataFrame(odd_rows(), RAW_SCHEMA)
    files.write_csv_feed(df, str(tmp_path / "csv"))
    files.write_json_feed(df, str(tmp_path / "json"))
    # Written again: replace, not append.
    files.write_csv_feed(df, str(tmp_path / "csv"))
    files.write_json_feed(df, str(tmp_path / "json"))
    want = sorted(df.collect(), key=repr)
    assert sorted(feeds.read_feed(spark, str(tmp_path / "csv")).collect(), key=repr) == want
    assert sorted(feeds.read_json_feed(spark, str(tmp_path / "json")).collect(), key=repr) == want


def test_feed_files_parse_like_the_writer(spark, tmp_path):
    df = spark.createDataFrame(odd_rows(), RAW_SCHEMA)
    files.write_csv_feed(df.coalesce(1), str(tmp_path / "csv"))
    part = next(p for p in (tmp_path / "csv").iterdir() if p.suffix == ".csv")
    stored = spark.createDataFrame([("feeds/x.csv", open(part, encoding="utf-8", newline="").read())], "file_name string, body string")
    parsed = feeds.parse_feed_files(stored)
    assert [r["record_no"] for r in parsed.collect()] == list(range(1, len(odd_rows()) + 1))
    assert sorted(parsed.select(*RAW_FIELDS).collect(), key=repr) == sorted(df.collect(), key=repr)


def test_append_duplicates_records(spark, tmp_path):
    df = spark.createDataFrame([("d1", 1, None) + (None,) * 13], "doc_id string, run_id bigint, inserted_at timestamp, " + ", ".join(f"{c} string" for c in RAW_FIELDS))
    store = str(tmp_path / "store")
    files.append_documents(df, store)
    files.append_documents(df, store)
    assert spark.read.parquet(store).count() == 2


def test_publish_reports_every_table(spark, tmp_path):
    ok = spark.range(3)

    def write(name, df):
        if name == "bad":
            raise ValueError("target refused")
        files.write_table(df, str(tmp_path / name))

    report = publish_tables(
        spark,
        {"first": ok, "bad": ok, "last": ok},
        write,
        lambda name: spark.read.parquet(str(tmp_path / name)).count(),
    ).collect()
    assert [(r["table_name"], r["ok"], r["rows_written"]) for r in report] == [
        ("first", True, 3),
        ("bad", False, None),
        ("last", True, 3),
    ]
    assert "target refused" in report[1]["error"]
    with pytest.raises(RuntimeError):
        publish_tables(spark, {"bad": ok}, write, lambda n: 0, raise_on_failure=True)
