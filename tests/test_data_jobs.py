"""Jobs without a reference SQL statement, checked on the stored tables against exact
answers, stated error bounds or an independent parser."""

import math
import os

import duckdb
import pytest

from rowhouse.plans import crawl, feeds, store
from tests.conftest import data_root, duck


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


def test_approx_distinct_codes_within_five_percent(spark, mid_dir):
    got = {r["run_id"]: r["n_codes_approx"] for r in store.approx_distinct_codes_per_run(spark, mid_dir).collect()}
    exact = dict(duck(mid_dir).execute("SELECT run_id, count(DISTINCT listing_code) FROM listing_docs GROUP BY run_id").fetchall())
    assert set(got) == set(exact)
    for run, n in exact.items():
        assert abs(got[run] - n) <= 0.05 * n


def _rank_ok(values, m, n_bound):
    ordered = sorted(values)
    n = len(ordered)
    lo = math.floor(n / 2 - 0.01 * n)
    hi = math.ceil(n / 2 + 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == m]
    return any(lo <= r <= hi for r in ranks)


def test_approx_median_area_rank_bound(spark, mid_dir):
    m = store.approx_median_area(spark, mid_dir).first()["median_area"]
    areas = [r[0] for r in duck(mid_dir).execute(
        "SELECT TRY_CAST(NULLIF(regexp_replace(area_text, '[^0-9]', '', 'g'), '') AS FLOAT) a FROM listing_docs"
    ).fetchall() if r[0] is not None]
    assert _rank_ok(areas, m, 0.01)


def test_approx_price_per_m2_rank_bound(spark, mid_dir):
    clean = store.clean_listings(spark, mid_dir).where("Area > 0").select("City", "Price", "Area").collect()
    groups = {}
    for r in clean:
        groups.setdefault(r["City"], []).append(float(r["Price"]) / float(r["Area"]))
    for r in store.approx_price_per_m2_by_city(spark, mid_dir).collect():
        vals = groups[r["City"]]
        assert r["n_rows"] == len(vals)
        assert _rank_ok(vals, r["median_ppm"], 0.01)


def test_scan_feed_csv_agrees_with_duckdb_csv_reader(spark, mid_dir, tmp_path):
    got = feeds.scan_feed_csv(spark, mid_dir)
    con = duck(mid_dir)
    bodies = con.execute("SELECT file_name, body FROM feed_files").fetchall()
    expected = []
    for i, (name, body) in enumerate(bodies):
        path = tmp_path / f"f{i}.csv"
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
        rows = duckdb.execute(
            f"SELECT * FROM read_csv('{path}', header=true, all_varchar=true, quote='\"', escape='\"', "
            "strict_mode=false, null_padding=true, parallel=false, delim=',')"
        ).fetchall()
        expected += [(name, n + 1, *[None if v is None else v for v in row]) for n, row in enumerate(rows)]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(expected)
    # DuckDB reads quoted empty strings as null as well; compare with that folded in.
    def fold(t):
        return tuple(None if v == "" else v for v in t)

    assert sorted(map(fold, rows), key=repr) == sorted(map(fold, expected), key=repr)


def test_feed_round_trip_is_exact(spark, mid_dir):
    rows = feeds.sink_feed_round_trip(spark, mid_dir).collect()
    assert rows and all(r["same_values"] for r in rows)
    assert {r["feed"] for r in rows} == {"csv", "json"}


def test_join_card_detail_keys_unique(spark, small_dir):
    df = crawl.join_card_detail(spark, small_dir)
    assert df.count() == df.select("run_id", "detail_url").distinct().count()
    dedup = crawl.dedupe_links(spark, small_dir)
    assert dedup.count() == dedup.select("run_id", "canonical_url").distinct().count()


def test_store_crawled_records_round_trip(spark, small_dir):
    stored = crawl.store_crawled_records(spark, small_dir)
    records = crawl.join_card_detail(spark, small_dir)
    from rowhouse.schema import RAW_FIELDS, STORE_SCHEMA

    assert stored.schema == STORE_SCHEMA
    assert sorted(stored.select("run_id", *RAW_FIELDS).collect()) == sorted(records.select("run_id", *RAW_FIELDS).collect())
    rows = stored.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    for r in rows:
        assert len(r["doc_id"]) == 24 and int(r["doc_id"], 16) >= 0
        assert int(r["doc_id"][:8], 16) == int(r["inserted_at"].replace(tzinfo=__import__("datetime").timezone.utc).timestamp())
