"""Grouping of relisted properties, compared with checking all pairs of records."""

import json
import random
from itertools import combinations

from rowhouse.operators import relisting
from rowhouse.plans import listings
from rowhouse.schema import FEED_KEYS, RAW_FIELDS

SCHEMA = "listing_code string, run_id long, street string, district string, city string, area_text string, description string"


def brute_force(rows):
    """All codes linked by any pair of records, as (code, group, size, first run, last run)."""
    rows = [r for r in rows if None not in r]
    group = {r[0]: r[0] for r in rows}
    for a, b in combinations(rows, 2):
        x, y = set(a[6].split()), set(b[6].split())
        if a[2:6] == b[2:6] and x | y and 5 * len(x & y) >= 4 * len(x | y):
            old, new = sorted((group[a[0]], group[b[0]]), reverse=True)
            group = {code: new if g == old else g for code, g in group.items()}
    out = []
    for code, own in group.items():
        members = [c for c, g in group.items() if g == own]
        runs = [r[1] for r in rows if r[0] == code]
        if len(members) > 1:
            out.append((code, min(members), len(members), min(runs), max(runs)))
    return sorted(out)


def made_rows(seed: int) -> list[tuple]:
    """Made up: retouched texts at few addresses, codes with several records, nulls and blank texts."""
    draw = random.Random(seed)
    rows = []
    for family in range(12):
        words = [f"w{draw.randrange(40)}" for _ in range(draw.choice([1, 4, 9, 20, 30]))]
        for _ in range(draw.choice([1, 3, 12])):
            text = list(words)
            for _ in range(draw.randrange(4)):
                text[draw.randrange(len(text))] = f"x{draw.randrange(9)}"
            address = (f"s{family % 2}", "d", draw.choice(["c", "c", "C"]), "50 m²")
            rows.append((f"{draw.randrange(60)}", draw.randrange(5), *address, " ".join(text)))
    rows += [("z1", 1, "s0", "d", "c", "50 m²", " \t"), ("z2", 1, "s0", "d", "c", "50 m²", ""), (None, 1, *rows[0][2:])]
    rows += [("n", 1, None, *rows[0][3:]), ("o", None, *rows[0][2:]), rows[0], (rows[0][0], 99, *rows[0][2:5], "9", "")]
    return rows


def test_groups_equal_all_pairs(spark):
    for seed in range(3):
        rows = made_rows(seed)
        found = relisting.relisted(spark.createDataFrame(rows, SCHEMA))
        assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_popular_address_is_not_compared_pair_by_pair(spark, monkeypatch):
    """300 retouched copies at one address: far fewer than 44,850 pairs are compared."""
    words = [f"w{i}" for i in range(60)]
    rows = [(f"{i:03}", 1, "s", "d", "c", "a", " ".join([*words, f"x{i}"])) for i in range(300)]
    compared = []
    similar = relisting.similar

    def counted(pairs, texts):
        compared.append(pairs.distinct().count())
        return similar(pairs, texts)

    monkeypatch.setattr(relisting, "similar", counted)
    found = relisting.relisted(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 300 and {r.group_code for r in found} == {"000"}
    assert sum(compared) <= 60 * 300


def test_late_records_count(spark, tmp_path, small_dir):
    texts = dict(zip(RAW_FIELDS, ["77", "t", "s", "d", "c", "a", "1 tỷ", None, None, None, None, "one two three", "u"]))
    store = [("d1", 3, None, *texts.values())]
    docs = spark.read.parquet(f"{small_dir}/listing_docs.parquet")
    spark.createDataFrame(store, docs.schema).write.parquet(f"{tmp_path}/listing_docs.parquet")
    late = spark.read.parquet(f"{small_dir}/late_records.parquet")
    line = json.dumps(dict(zip(FEED_KEYS, ["78", *list(texts.values())[1:]])))
    lines = [("landing/run=5/late-1.jsonl", n, None, payload) for n, payload in enumerate([line, line, line[:-9]], 1)]
    spark.createDataFrame(lines, late.schema).write.parquet(f"{tmp_path}/late_records.parquet")
    rows = sorted(map(tuple, listings.relisted_properties(spark, str(tmp_path)).collect()))
    assert rows == [("77", "77", 2, 3, 3), ("78", "77", 2, 5, 5)]


def test_texts_are_known_by_short_ids(spark, monkeypatch):
    """Ids go through every shuffle, so they are 32 bytes and not their hex digits."""
    seen = []
    links = relisting.text_links
    monkeypatch.setattr(relisting, "text_links", lambda texts, known: seen.append(texts) or links(texts, known))
    relisting.relisted(spark.createDataFrame(made_rows(0), SCHEMA))
    assert {len(row.node) for row in seen[0].collect()} == {32}
