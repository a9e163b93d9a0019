"""Streaming ingest and run counts: multiple batches, restarts and replays.

The landing lines below are made up for the tests (JSON objects, broken payloads, a
redelivered file and a line read twice)."""

import datetime
import json


from rowhouse.schema import FEED_KEYS, LANDING_SCHEMA
from rowhouse.streaming import counts, ingest

T0 = datetime.datetime(2024, 5, 1, 8, 0, 0)


def payload(code, price="3 tỷ", extra=None, escape=False):
    obj = {k: None for k in FEED_KEYS}
    obj.update({"Mã_tin": code, "Giá": price, "Tiêu_đề": "Nhà đẹp"})
    if extra:
        obj.update(extra)
    return json.dumps(obj, ensure_ascii=escape)


def at(minutes):
    return T0 + datetime.timedelta(minutes=minutes)


FILE_A = "landing/run=11/part-000.jsonl"
FILE_B = "landing/run=11/part-001.jsonl"
FILE_C = "landing/run=12/part-000.jsonl"

BATCHES = [
    [
        (FILE_A, 1, at(0), payload("1")),
        (FILE_A, 2, at(0), payload("2", price=0, escape=True)),
        (FILE_A, 3, at(0), ""),
        (FILE_A, 3, at(0), ""),
        (FILE_A, 4, at(0), '{"Mã_tin": "3", "Giá": "1 t'),
    ],
    [
        (FILE_B, 1, at(10), payload(None)),
        (FILE_B, 2, at(10), payload("  ")),
        (FILE_B, 3, at(10), "[1, 2]"),
        (FILE_A, 1, at(20), payload("1")),
        (FILE_A, 2, at(20), payload("2", price=0, escape=True)),
    ],
    [
        (FILE_C, 1, at(30), payload("4", extra={"extra": 1})),
        (FILE_C, 1, at(30), payload("4", extra={"extra": 1})),
        (FILE_A, 4, at(40), '{"Mã_tin": "3", "Giá": "1 t'),
    ],
]


def write_batch(spark, folder, i):
    spark.createDataFrame(BATCHES[i], LANDING_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/arrival={i}"
    )


def expected_store(upto):
    rows = [r for b in BATCHES[: upto + 1] for r in b]
    first = {}
    for name, line, arrived, text in rows:
        try:
            ok = isinstance(json.loads(text), dict)
        except ValueError:
            ok = False
        if not ok:
            continue
        key = (name, line)
        if key not in first or arrived < first[key][0]:
            first[key] = (arrived, json.loads(text))
    return {k: (v[0], v[1]["Mã_tin"], v[1]["Giá"]) for k, v in first.items()}


def store_view(spark, paths):
    got = ingest.read_store(spark, paths).collect()
    return {(r["file_name"], r["line_no"]): (r["first_arrived_at"], r["listing_code"], r["price_text"]) for r in got}


def test_ingest_is_exactly_once_across_restarts(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    paths = ingest.IngestPaths.under(str(tmp_path / "pipeline"))
    for i in range(2):
        write_batch(spark, landing_dir, i)
    stream = ingest.landing_stream(spark, f"{landing_dir}/*", max_files_per_trigger=1)
    ingest.start_ingest(stream, paths).awaitTermination()
    assert store_view(spark, paths) == {
        k: (v[0], v[1], None if v[2] is None else str(v[2])) for k, v in expected_store(1).items()
    }

    # A new file arrives; the restarted query picks up from its checkpoint.
    write_batch(spark, landing_dir, 2)
    stream = ingest.landing_stream(spark, f"{landing_dir}/*", max_files_per_trigger=1)
    ingest.start_ingest(stream, paths).awaitTermination()
    got = store_view(spark, paths)
    expected = {k: (v[0], v[1], None if v[2] is None else str(v[2])) for k, v in expected_store(2).items()}
    assert got == expected
    assert got[(FILE_A, 2)][2] == "0"
    quarantined = ingest.read_quarantine(spark, paths)
    assert {r["reason"] for r in quarantined.collect()} == {"empty", "not_json_object"}


def test_replayed_batch_changes_nothing(spark, tmp_path):
    paths = ingest.IngestPaths.under(str(tmp_path / "pipeline"))
    first = spark.createDataFrame(BATCHES[0], LANDING_SCHEMA)
    second = spark.createDataFrame(BATCHES[1], LANDING_SCHEMA)
    ingest.ingest_batch(first, 0, paths)
    ingest.ingest_batch(second, 1, paths)
    before = sorted(ingest.read_store(spark, paths).collect())
    ingest.ingest_batch(second, 1, paths)
    assert sorted(ingest.read_store(spark, paths).collect()) == before
    assert len(before) == len(expected_store(1))


def test_run_counts_survive_restart(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    root = str(tmp_path / "counts")
    write_batch(spark, landing_dir, 0)
    write_batch(spark, landing_dir, 1)
    counts.start_run_counts(ingest.landing_stream(spark, f"{landing_dir}/*", 1), root).awaitTermination()
    write_batch(spark, landing_dir, 2)
    counts.start_run_counts(ingest.landing_stream(spark, f"{landing_dir}/*", 1), root).awaitTermination()
    got = {r["run_id"]: tuple(r)[1:] for r in counts.run_counts(spark, root).collect()}
    # run 11: lines A1 A2 A3 A4 B1 B2 B3; accepted A1 A2; run 12: one line, accepted.
    assert got == {11: (7, 2, 5, at(40)), 12: (1, 1, 0, at(30))}


def test_replayed_batch_leaves_run_counts(spark, tmp_path):
    root = str(tmp_path / "counts")
    batches = [spark.createDataFrame(rows, LANDING_SCHEMA) for rows in BATCHES]
    for i in (0, 1, 1, 2, 2):
        counts.count_batch(batches[i], i, root)
    got = {r["run_id"]: tuple(r)[1:] for r in counts.run_counts(spark, root).collect()}
    assert got == {11: (7, 2, 5, at(40)), 12: (1, 1, 0, at(30))}


def test_lines_without_run_id_are_stored_once(spark, tmp_path):
    paths = ingest.IngestPaths.under(str(tmp_path / "pipeline"))
    # A made-up landing file whose name carries no run id, delivered twice.
    rows = [("landing/misc/part-000.jsonl", 1, at(0), payload("9"))]
    again = [("landing/misc/part-000.jsonl", 1, at(5), payload("9"))]
    ingest.ingest_batch(spark.createDataFrame(rows, LANDING_SCHEMA), 0, paths)
    ingest.ingest_batch(spark.createDataFrame(again, LANDING_SCHEMA), 1, paths)
    stored = ingest.read_store(spark, paths).collect()
    assert len(stored) == 1 and stored[0]["first_arrived_at"] == at(0)
