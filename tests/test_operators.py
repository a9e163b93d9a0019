"""Operators checked against brute-force Python on rows built here (odd rows included)."""

import datetime
import math
import random

from pyspark.sql import functions as F

from rowhouse.operators import history, medians, model
from rowhouse.schema import CLEAN_SCHEMA, RAW_FIELDS, STORE_SCHEMA


def brute_lower_median(values):
    vals = sorted(v for v in values if v is not None)
    return vals[math.ceil(len(vals) / 2) - 1] if vals else None


def test_lower_median_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g in ["hot", "a", "b", None]:
        n = 3000 if g == "hot" else rng.randint(1, 40)
        for _ in range(n):
            v = rng.choice([None, rng.randint(-5, 50), 7])
            rows.append((g, v))
    rows.append(("only_null", None))
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r["g"]: r["median"] for r in medians.lower_median(df, "v", ["g"]).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    expected = {g: brute_lower_median(vs) for g, vs in groups.items() if brute_lower_median(vs) is not None}
    assert got == expected
    overall = medians.global_lower_median(df, "v").first()["median"]
    assert overall == brute_lower_median([v for _, v in rows])
    empty = medians.global_lower_median(df.where("v IS NULL"), "v").first()["median"]
    assert empty is None


def test_median_of_a_narrow_band_ranks_few_values(spark):
    values = spark.range(100_000).select((F.lit(50_000_000) + F.col("id") / 100).alias("v"))
    hist = values.select(F.col("v").alias("_v"), F.lit(1).alias("_c"))
    assert medians.middle_values(hist, []).count() < 10
    assert medians.lower_median(values, "v").first()["median"] == 50_000_000 + 49_999 / 100
    large = spark.range(1001).select((F.lit(2**62) + F.col("id")).alias("v"))
    assert medians.lower_median(large, "v").first()["median"] == 2**62 + 500


def test_approx_median_within_rank_bound(spark):
    vals = [float(i % 997) for i in range(20000)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    m = medians.approx_median(df, "v", rank_error=0.01).first()["median"]
    ordered = sorted(v for v in vals if v is not None)
    n = len(ordered)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == m]
    assert any(abs(r - n / 2) <= 0.01 * n + 1 for r in ranks)


def clean_rows(spark, rows):
    full = [r + (None,) * (len(CLEAN_SCHEMA.fields) - len(r)) for r in rows]
    return spark.createDataFrame(full, CLEAN_SCHEMA)


def test_listing_keys_unique_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(model, "EXPAND_CHUNK", 3)
    rows = [("p1", "T", None, "D", "C")] * 8 + [("p2", "T", "S", None, None), (None, None, None, None, None)] * 2
    clean = clean_rows(spark, rows)
    a = model.listing_table(clean)
    b = model.listing_table(clean.repartition(5))
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == len(rows)
    assert a.select("Listing_ID").distinct().count() == len(rows)
    loc = model.location_table(clean)
    assert loc.count() == 3
    checks = {r["check_name"]: (r["passed"], r["violations"]) for r in model.key_checks(loc, a).collect()}
    assert checks == {
        "location_id_unique": (True, 0),
        "listing_id_unique": (True, 0),
        "listing_location_found": (True, 0),
    }


def short_hash(*cols):
    """A hash of two values, so that most keys clash."""
    return F.pmod(F.xxhash64(*cols), F.lit(2))


def test_listing_keys_are_unique_when_hashes_clash(spark, monkeypatch):
    monkeypatch.setattr(model, "content_key", short_hash)
    clean = clean_rows(spark, [(f"p{i % 15}", "T", None, "D", "C") for i in range(40)])
    one, other = (sorted(model.listing_table(c).collect()) for c in (clean, clean.repartition(7)))
    assert one == other
    assert len({r["Listing_ID"] for r in one}) == 40


def test_merged_locations_get_free_keys_when_hashes_clash(spark, monkeypatch):
    monkeypatch.setattr(model, "content_key", short_hash)
    places = [("p", "t", f"S{i}", "D", None) for i in range(9)]
    published = model.location_table(clean_rows(spark, places[:1]))
    merged = model.merge_locations(published, clean_rows(spark, places))
    rows = merged.collect()
    assert len(rows) == len({r["Location_ID"] for r in rows}) == 9
    assert published.first() in rows
    again = model.merge_locations(spark.createDataFrame(rows, merged.schema), clean_rows(spark, places))
    assert sorted(again.collect()) == sorted(rows)


def test_key_checks_report_violations(spark):
    loc = spark.createDataFrame([(1, "a", None, None), (1, "b", None, None), (2, "c", None, None)], "Location_ID bigint, District string, City string, Street_Name string")
    lst = spark.createDataFrame([(10, "p", 1, "t"), (10, "p", 2, "t"), (11, "q", 3, "t")], "Listing_ID bigint, Property_ID string, Location_ID bigint, Title string")
    checks = {r["check_name"]: (r["passed"], r["violations"]) for r in model.key_checks(loc, lst).collect()}
    assert checks == {
        "location_id_unique": (False, 1),
        "listing_id_unique": (False, 1),
        "listing_location_found": (False, 2),
    }


def test_merge_locations_keeps_keys_and_is_idempotent(spark):
    first = clean_rows(spark, [("p", "t", "S1", "D", "C"), ("q", "t", None, "D", None)])
    later = clean_rows(spark, [("r", "t", "S1", "D", "C"), ("s", "t", "S2", "D", "C")])
    published = model.location_table(first).withColumn("Location_ID", F.col("Location_ID") + 1)
    merged = model.merge_locations(published, later)
    again = model.merge_locations(merged, later)
    assert sorted(merged.collect()) == sorted(again.collect())
    ids = {(r["Street_Name"], r["City"]): r["Location_ID"] for r in merged.collect()}
    kept = {(r["Street_Name"], r["City"]): r["Location_ID"] for r in published.collect()}
    assert all(ids[k] == v for k, v in kept.items())
    assert len(ids) == 3


def test_merge_locations_rekeys_a_colliding_new_location(spark):
    later = clean_rows(spark, [("r", "t", "S9", "D9", "C9")])
    key = model.location_table(later).first()["Location_ID"]
    # A published location that happens to hold the new location's key.
    published = spark.createDataFrame([(key, "other", None, None)], "Location_ID bigint, District string, City string, Street_Name string")
    merged = model.merge_locations(published, later).collect()
    assert len(merged) == 2
    assert len({r["Location_ID"] for r in merged}) == 2
    assert [r["Location_ID"] for r in merged if r["District"] == "other"] == [key]


def store_rows(spark, rows):
    base = datetime.datetime(2024, 1, 1)
    out = []
    for i, (run, code, price, minutes) in enumerate(rows):
        rec = {f: None for f in RAW_FIELDS}
        rec.update(listing_code=code, price_text=price, detail_url="u")
        out.append((f"{i:024x}", run, base + datetime.timedelta(minutes=minutes), *[rec[f] for f in RAW_FIELDS]))
    return spark.createDataFrame(out, STORE_SCHEMA)


def test_history_operators_against_brute_force(spark):
    rows = [
        (1, "A", "1 tỷ", 0), (1, "A", "1 tỷ", 1), (1, "B", None, 2),
        (2, "A", "2 tỷ", 10), (2, "A", "3 tỷ", 10), (2, "C", "5 tỷ", 11),
        (3, "B", "x", 20), (3, "C", "5 tỷ", 21), (3, None, "1 tỷ", 22),
        (5, "A", None, 30),
    ]
    docs = store_rows(spark, rows)
    changes = {(r["listing_code"], r["run_id"]): (r["prev_run_id"], r["prev_price"], r["price"]) for r in history.price_change_history(docs).collect()}
    # Run 2 of A: both records inserted at the same minute; the greater doc_id (3 tỷ) wins.
    assert changes == {
        ("A", 2): (1, 1_000_000_000, 3_000_000_000),
        ("A", 5): (2, 3_000_000_000, 0),
    }
    per_run = {r["run_id"]: (r["n_listed"], r["n_new"], r["n_gone"]) for r in history.new_and_delisted_per_run(docs).collect()}
    assert per_run == {1: (2, 2, 0), 2: (2, 1, 1), 3: (2, 0, 1), 5: (1, 0, 2)}
    presence = {r["listing_code"]: (r["first_run_id"], r["last_run_id"], r["n_runs"], r["n_records"]) for r in history.listing_presence(docs).collect()}
    assert presence == {"A": (1, 5, 3, 5), "B": (1, 3, 2, 2), "C": (2, 3, 2, 2)}
    copies = [(r["run_id"], r["listing_code"], r["n_copies"]) for r in history.dedupe_store_records(docs).collect()]
    assert (1, "A", 2) in copies and len(copies) == len(rows) - 1
    latest = {r["listing_code"]: r["price_text"] for r in history.latest_records(docs).collect()}
    assert latest == {"A": None, "B": "x", "C": "5 tỷ"}
    assert history.latest_records(docs.union(docs)).count() == 3


def test_lower_median_on_boundaries_and_doubles(spark):
    rng = random.Random(11)
    edges = []
    for k in range(0, 62, 3):
        edges += [2**k - 2, 2**k - 1, 2**k, 2**k + 1]
    edges += [-e for e in edges] + [0, 0, 0]
    rows = [("edges", float(e)) for e in edges]
    rows += [("hot", rng.uniform(-1e6, 1e9)) for _ in range(5000)]
    rows += [("hot", 123456.5)] * 3000
    rows += [("tiny", 1e-300), ("tiny", -1e-300), ("tiny", 0.0), ("tiny", 5e-324)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in medians.lower_median(df, "v", ["g"]).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert got == {g: brute_lower_median(vs) for g, vs in groups.items()}
    whole = medians.global_lower_median(df, "v").first()["median"]
    assert whole == brute_lower_median([v for _, v in rows])


def test_reposted_listings_on_built_rows(spark):
    schema = "run_id bigint, Property_ID string, Title string, Street_Name string, District string, City string, Area float"
    rows = [
        (1, "a", "Nhà", "S", None, "C", 50.0),
        (1, "a", "Nhà", "S", None, "C", 50.0),
        (1, "b", "Nhà", "S", None, "C", 50.0),
        (1, "c", "Nhà", "S", None, "C", 51.0),
        (2, "d", "Nhà", "S", None, "C", 50.0),
        (1, None, "Nhà", "S", None, "C", 50.0),
    ]
    got = sorted(
        (r["run_id"], r["Property_ID"], r["n_records"], r["n_codes"])
        for r in history.reposted_listings(spark.createDataFrame(rows, schema)).collect()
    )
    assert got == [(1, "a", 2, 2), (1, "b", 1, 2)]


def test_versioned_table_continues_from_published_versions(spark, tmp_path):
    from rowhouse.plans.snapshot import VersionedTable

    root = str(tmp_path / "table")
    first = VersionedTable(spark, root)
    assert first.current() is None
    first.publish(spark.range(3))
    first.publish(spark.range(5))
    reopened = VersionedTable(spark, root)
    assert reopened.version == 2
    assert reopened.current().count() == 5
    reopened.publish(spark.range(7))
    assert VersionedTable(spark, root).current().count() == 7


def test_fill_missing_parameters(spark):
    from rowhouse.operators import cleaning

    typed = spark.createDataFrame(
        [(None, None, None, ""), (None, 2, None, None)],
        "Area float, Bedrooms int, Bathrooms int, Legal_Status string",
    )
    out = cleaning.fill_missing(typed, label="n/a", zero_cols=["Bedrooms"], unknown_cols=["Legal_Status"]).collect()
    # Every area is null, so there is no median and Area stays null.
    assert [tuple(r) for r in out] == [(None, 0, None, ""), (None, 2, None, "n/a")]
