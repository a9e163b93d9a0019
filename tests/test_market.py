"""Versions, comparable listings and the price index against brute-force answers on made-up records."""

import datetime
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from rowhouse.operators import comparables, price_index, versions
from rowhouse.operators.history import latest_records
from rowhouse.plans import market
from rowhouse.schema import STORE_COLUMNS, STORE_SCHEMA


def stored(number: int, **values) -> tuple:
    at = datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=number // 3)
    row = {"doc_id": f"{number:05d}", "inserted_at": at, "detail_url": "u"} | values
    return tuple(row.get(c) for c in STORE_COLUMNS)


def made_records(n: int, runs: int, codes: int) -> list[tuple]:
    draw = random.Random(5)
    rows = []
    for i in range(n):
        rows.append(
            stored(
                i,
                run_id=draw.randrange(runs) * 10,
                listing_code=draw.choice([None, *map(str, range(codes))]),
                city=draw.choice(["A", "A", "A", "B", None]),
                district=draw.choice(["x", "x", "y"]),
                area_text=draw.choice(["50 m²", "50,5", "52", "49,5 m2", "60", "0", "Không rõ", None]),
                price_text=draw.choice(["2 tỷ", "2,5 tỷ", "900 triệu", "Thỏa thuận", None]),
                bedrooms_text=draw.choice(["2", "3 PN", "5", None]),
            )
        )
    return rows


def test_versions_are_the_series_of_equal_states(spark):
    rows = made_records(400, 12, 30)
    # few values, so that states last for several runs
    docs = spark.createDataFrame(rows, STORE_SCHEMA).withColumns(
        {c: F.lit("x") for c in ("city", "district", "price_text", "bedrooms_text")}
        | {"area_text": F.when(F.col("run_id") % 40 == 0, F.lit("50")).otherwise(F.lit(None).cast("string"))}
    )
    docs = docs.unionByName(docs.limit(1).withColumns({"run_id": F.lit(500).cast("long"), "listing_code": F.lit(None).cast("string")}))
    runs = sorted({r.run_id for r in docs.select("run_id").collect()})
    seen = defaultdict(dict)
    for r in docs.orderBy("inserted_at", "doc_id").collect():
        if r.listing_code is not None:
            seen[r.listing_code][r.run_id] = r.area_text
    expected = []
    for code, states in seen.items():
        for here, after, before in zip(runs, [*runs[1:], None], [None, *runs]):
            if here not in states:
                continue
            if before not in states or states[before] != states[here]:
                expected.append([code, here, None])
            expected[-1][2] = after
    at_once = versions.merge_versions(None, docs)
    found = {tuple(r) for r in at_once.select("Property_ID", "valid_from", "valid_to").collect()}
    assert at_once.count() == len(expected) and found == set(map(tuple, expected))

    merged = None
    for some in (runs[:5], runs[5:6], runs[3:9], runs[9:]):
        merged = versions.merge_versions(merged, docs.where(F.col("run_id").isin(some))).checkpoint()
    assert Counter(merged.collect()) == Counter(at_once.collect())


def test_versions_as_of_a_run_are_its_listings(spark, odd_dir):
    found = market.listing_versions(spark, odd_dir).persist()
    docs = spark.read.parquet(f"{odd_dir}/listing_docs.parquet").dropna(subset=["listing_code"])
    for run in [r.run_id for r in docs.select("run_id").distinct().collect()]:
        valid = found.where((F.col("valid_from") <= run) & (F.col("valid_to").isNull() | (F.col("valid_to") > run)))
        codes = sorted(r.Property_ID for r in valid.collect())
        assert codes == sorted(r.listing_code for r in docs.where(F.col("run_id") == run).select("listing_code").distinct().collect())


def test_comparables_equal_all_pairs(spark):
    docs = latest_records(spark.createDataFrame(made_records(600, 3, 300), STORE_SCHEMA))
    areas = {"50 m²": "50", "50,5": "50.5", "52": "52", "49,5 m2": "49.5", "60": "60"}
    prices = {"2 tỷ": 2_000_000_000, "2,5 tỷ": 2_500_000_000, "900 triệu": 900_000_000}
    rooms = {"2": 2, "3 PN": 3, "5": 5, None: 0}
    rows = [r for r in docs.collect() if r.city and r.district and r.area_text in areas]
    expected = set()
    for r in rows:
        area, found = Decimal(areas[r.area_text]), []
        for o in rows:
            if o.price_text in prices and (o.city, o.district) == (r.city, r.district) and o.listing_code != r.listing_code:
                other = Decimal(areas[o.area_text])
                apart = abs(rooms[o.bedrooms_text] - rooms[r.bedrooms_text])
                found.append((abs(area - other), apart, -o.inserted_at.timestamp(), o.listing_code, prices[o.price_text], float(other)))
        for rank, o in enumerate(sorted(found)[:4], 1):
            expected.add((r.listing_code, rank, o[3], o[4], round(o[4] / o[5], 3)))
    found = [(*r[:4], round(r[4], 3)) for r in comparables.comparable_listings(docs, 4).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_price_index_is_the_least_squares_solution(spark):
    draw = random.Random(2)
    rows, prices = [], {}
    for code in range(40):
        # runs 6 and 7 share no listing with the others
        for run in draw.sample(range(6), 3) if code < 35 else [6, 7]:
            prices[str(code), run] = draw.randrange(500, 5000)
            rows.append(stored(len(rows), run_id=run, listing_code=str(code), city="A", price_text=f"{prices[str(code), run]} triệu"))
    rows += [
        stored(900, run_id=3, listing_code="z", city="B", price_text="1 tỷ"),
        stored(901, run_id=4, listing_code="z", city="B", price_text="0"),
        stored(902, run_id=4, listing_code="y", city=None, price_text="1 tỷ"),
    ]
    effects = np.zeros((len(prices), 48))
    for i, (code, run) in enumerate(prices):
        effects[i, run] = effects[i, 8 + int(code)] = 1
    solution = np.linalg.lstsq(effects, np.log(list(prices.values())), rcond=None)[0]
    records = spark.createDataFrame(rows, STORE_SCHEMA)
    found = {(r.city, r.run_id): r for r in price_index.matched_price_index(records).collect()}
    assert sorted(found) == [*(("A", run) for run in range(8)), ("B", 3)]
    for run in range(6):
        assert math.isclose(found["A", run].price_index, 100 * math.exp(solution[run] - solution[0]), rel_tol=1e-9)
    assert found["A", 6].price_index is None and found["A", 7].price_index is None and found["B", 3].price_index == 100
    assert all(r.n_listings == sum(run == r.run_id for _, run in prices) for r in found.values() if r.city == "A")


def test_empty_store(spark):
    none = spark.createDataFrame([], STORE_SCHEMA)
    assert versions.merge_versions(versions.merge_versions(None, none), none).isEmpty()
    assert comparables.comparable_listings(none).isEmpty() and price_index.matched_price_index(none).isEmpty()
