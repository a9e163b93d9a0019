"""Inputs that readers must take exactly: long and malformed records, strict JSON, page markup."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowhouse.operators.html_tree import parse
from rowhouse.plans import landing as landing_jobs
from rowhouse.schema import FEED_KEYS
from rowhouse.sources import feeds
from rowhouse.sources.feeds import parse_csv_body, parse_feed_files
from rowhouse.sources.landing import quoted_numbers, raw_fields, reject_reason
from rowhouse.streaming import ingest


def test_long_fields_and_blank_lines(spark):
    long = "x" * 200_000
    body = ",".join(FEED_KEYS) + f"\r\n{long}" + ",a" * 12 + "\r\n\r\n"
    assert parse_csv_body(body) == [[long, *["a"] * 12]]


def test_record_of_wrong_width_is_an_error(spark):
    files = spark.createDataFrame([("f.csv", "h\r\na,b\r\n")], "file_name string, body string")
    with pytest.raises(Exception, match="2 fields instead of 13"):
        parse_feed_files(files).collect()


@pytest.mark.parametrize(
    "payload, reason",
    [
        ('{"Mã_tin":"1"}', None),
        ('{"Mã_tin":"it\'s \\" 1"}', None),
        ('{"Mã_tin":"1"} trailing', "not_json_object"),
        ('{"Mã_tin":"1"} {"Mã_tin":"2"}', "not_json_object"),
        ('{"Mã_tin":"1"},{"Mã_tin":"2"}', "not_json_object"),
        ("{'Mã_tin':'1'}", "not_json_object"),
    ],
)
def test_only_one_json_object_is_accepted(spark, payload, reason):
    rows = spark.createDataFrame([(payload,)], "payload string")
    assert rows.select(reject_reason(F.col("payload"))).first()[0] == reason


def test_numbers_keep_their_text(spark):
    payload = '{"Mã_tin":1.50,"Gi\\u00e1": 1e3 ,"Mô_tả":"say \\"Giá\\": 5, ok"}'
    rows = spark.createDataFrame([(payload,)], "payload string")
    got = rows.select(*raw_fields(F.col("payload"))).first()
    assert (got["listing_code"], got["price_text"], got["description"]) == ("1.50", "1e3", 'say "Giá": 5, ok')
    assert rows.select(quoted_numbers(F.lit(None).cast("string"))).first()[0] is None


def test_redelivery_processed_first_keeps_the_earliest_arrival(spark, tmp_path):
    paths = ingest.IngestPaths.under(str(tmp_path))
    for batch, hour in ((0, 13), (1, 8), (2, 9)):
        row = ("landing/run=1/a.jsonl", 1, dt.datetime(2024, 1, 1, hour), '{"Mã_tin":"1"}')
        lines = spark.createDataFrame([row], "file_name string, line_no int, arrived_at timestamp, payload string")
        ingest.ingest_batch(lines, batch, paths)
    stored = ingest.read_store(spark, paths).collect()
    assert [r["first_arrived_at"].hour for r in stored] == [8]


def test_late_files_on_built_rows(spark, tmp_path):
    end = dt.datetime(2024, 1, 1)
    runs = [(1, end), (2, None)]
    spark.createDataFrame(runs, "run_id long, ended_at timestamp").write.parquet(f"{tmp_path}/crawl_runs.parquet")
    hours = {"run=1/late": [25, 30], "run=1/edge": [24], "run=1/redelivered": [1, 50], "run=2/open": [99]}
    rows = [(f"landing/{name}", 1, end + dt.timedelta(hours=h), "{}") for name, hs in hours.items() for h in hs]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, arrived_at timestamp, payload string")
    lines.write.parquet(f"{tmp_path}/landing_records.parquet")
    late = landing_jobs.landing_late_files(spark, str(tmp_path)).collect()
    assert [(r["file_name"], r["hours_late"]) for r in late] == [("landing/run=1/late", 25.0)]


def test_comments_and_slashes_in_markup():
    def first(html):
        return parse(html).elements()[0]

    assert first("<p>one<!-- c -->two</p>").first_text() == "one"
    assert first("<div/>text</div>").first_text() == "text"
    link = first("<a href=/x/>text</a>")
    assert (link.attrs["href"], link.first_text()) == ("/x/", "text")


def test_feed_records_come_in_slices():
    """A made-up feed of one large file and one without text."""
    record = '"a\r\nb","",' + "," * 10
    body = "\r\n".join([",".join(FEED_KEYS), *[record] * (feeds.FEED_SLICE + 5)])
    files = pa.RecordBatch.from_pydict({"file_name": ["f.csv", "none.csv"], "body": [body, None]})
    parts = list(feeds._parse_batches(iter([files])))
    assert [part.num_rows for part in parts] == [feeds.FEED_SLICE, 5]
    rows = [row for part in parts for row in part.to_pylist()]
    assert [row["record_no"] for row in rows] == list(range(1, feeds.FEED_SLICE + 6))
    assert {(row["listing_code"], row["title"], row["street"]) for row in rows} == {("a\r\nb", "", None)}
