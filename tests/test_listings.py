"""History of several sources, comparison with pages, and price estimates."""

import datetime
import math
import random
import statistics

from pyspark.sql import functions as F

from rowhouse.operators import gathering, price_model
from rowhouse.plans import crawl, listings
from rowhouse.schema import RAW_FIELDS, STORE_SCHEMA

URL = "https://nhaban.example/ban-nha/x"
TEXTS = ", ".join(f"{c} string" for c in RAW_FIELDS)


def record(url, title="t", **values):
    raw = dict.fromkeys(RAW_FIELDS) | {"title": title, "detail_url": url} | values
    return tuple(raw[c] for c in RAW_FIELDS)


def at(day: int) -> datetime.datetime:
    return datetime.datetime(2024, 5, day)


def test_history_takes_the_first_source_and_its_latest_record(spark):
    store = [
        (1, at(1), "b", *record(f"{URL}#top", "old")),
        (1, at(2), "a", *record(f"{URL}?b=2&a=1", "other page")),
        (1, at(1), "c", *record(URL, None)),
        (None, at(1), "d", *record(URL)),
        (1, at(3), "e", *record("")),
        (1, at(3), "f", *record(None)),
    ]
    feed = [(1, *record(URL, "feed")), (1, *record("HTTPS://NHABAN.example/y")), (2, *record(f"{URL}?a=1&b=2", "feed"))]
    sources = {
        "store": (spark.createDataFrame(store, f"run_id long, inserted_at timestamp, doc_id string, {TEXTS}"), ["inserted_at", "doc_id"]),
        "feed": (spark.createDataFrame(feed, f"run_id long, {TEXTS}"), []),
    }
    found = gathering.complete_history(sources).select("run_id", "detail_url", "source", "n_records", "title").collect()
    assert sorted(map(tuple, found)) == [
        (1, "HTTPS://nhaban.example/y", "feed", 1, "t"),
        (1, URL, "store", 3, None),
        (1, f"{URL}?a=1&b=2", "store", 1, "other page"),
        (2, f"{URL}?a=1&b=2", "feed", 1, "feed"),
    ]


def test_history_covers_every_source(spark, odd_dir):
    rows = listings.complete_listing_history(spark, odd_dir).persist()
    keys = rows.select("run_id", "detail_url")
    assert rows.count() == keys.distinct().count() and rows.where("n_records < 1").isEmpty()
    assert {r.source for r in rows.select("source").distinct().collect()} == {"store", "landing", "feed", "pages"}
    for part in (crawl.join_card_detail(spark, odd_dir), gathering.by_page(spark.read.parquet(f"{odd_dir}/listing_docs.parquet"))):
        assert part.select("run_id", "detail_url").subtract(keys).isEmpty()


def test_comparison_has_four_outcomes(spark):
    pages = [(1, *record(f"{URL}{n}", street="Hoa Sữa", city=None)) for n in "abc"]
    store = [
        ("1", 1, at(1), *record(f"{URL}a", "earlier", street="Hoa Sữa")),
        ("2", 1, at(2), *record(f"{URL}a#x", street="Đường\n Hoa  Sữa, Phường 3")),
        ("3", 1, at(1), *record(f"{URL}b", "T", street="Hoa Sữa", city="")),
        ("4", 1, at(1), *record(f"{URL}d")),
    ]
    found = gathering.compare_with_pages(
        spark.createDataFrame(pages, f"run_id long, {TEXTS}"), spark.createDataFrame(store, STORE_SCHEMA)
    )
    assert {r.detail_url[-1]: (r.outcome, r.changed_fields) for r in found.collect()} == {
        "a": ("same", []), "b": ("changed", ["title", "city"]), "c": ("only_pages", None), "d": ("only_store", None)
    }


def made_listings(n: int) -> list[tuple]:
    """Made up: prices follow the area and the city; a fifth have no price."""
    draw = random.Random(1)
    rows = []
    for i in range(n):
        area, city = draw.randrange(20, 300), draw.choice("ABCD")
        price = round(area * 60 * (1 + "ABCD".index(city)) * math.exp(draw.gauss(0, 0.2)))
        texts = {"listing_code": str(i), "area_text": f"{area} m²", "city": city, "price_text": f"{price} triệu"}
        texts |= {"price_text": "Thỏa thuận"} if i % 5 == 0 else {}
        texts |= {"area_text": None, "city": None} if i % 50 == 0 else {}
        rows.append(record(URL, **texts))
    return rows


def test_estimates_beat_the_median(spark):
    rows = spark.createDataFrame(made_listings(4000), TEXTS)
    found = price_model.estimate_prices(rows).collect()
    assert sum(r.role == "unpriced" for r in found) == 800 and all(r.estimated_price > 0 for r in found)
    held = [r for r in found if r.role == "held_out"]
    assert 0.15 <= len(held) / 3200 <= 0.25 and all(r.price is None for r in found if r.role == "unpriced")
    codes = [r.Property_ID for r in held]
    learned = rows.where("price_text <> 'Thỏa thuận'").where(~F.col("listing_code").isin(codes))
    median = statistics.median(r.price for r in price_model.features(learned).collect())
    error = statistics.mean(abs(math.log(r.estimated_price / r.price)) for r in held)
    assert error < 0.5 * statistics.mean(abs(math.log(median / r.price)) for r in held)

    # Held-out prices have no influence.
    changed = F.when(F.col("listing_code").isin(codes), F.lit("9 tỷ")).otherwise(F.col("price_text"))
    again = price_model.estimate_prices(rows.withColumn("price_text", changed)).collect()
    before = {r.Property_ID: r.estimated_price for r in found}
    assert all(math.isclose(before[r.Property_ID], r.estimated_price, rel_tol=1e-6) for r in again)


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([record(URL, listing_code="1"), record(URL, listing_code="2", price_text="0 tỷ")], TEXTS)
    assert price_model.estimate_prices(rows).collect() == []
