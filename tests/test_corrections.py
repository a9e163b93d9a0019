"""Late landing files merged as a stream: any order, delivery or restart gives the same state."""

import json
import random

from rowhouse.plans.snapshot import VersionedTable
from rowhouse.schema import FEED_KEYS, LANDING_SCHEMA, RAW_FIELDS, STORE_SCHEMA
from rowhouse.streaming import corrections, ingest


def made_docs(spark):
    """Made up: listings 0 to 5 with records of runs 2 and 4."""
    texts = dict.fromkeys(RAW_FIELDS)
    rows = [
        (f"d{code}{run}{copy}", run, None, *(texts | {"listing_code": str(code), "title": f"store {run} {copy}"}).values())
        for code in range(6)
        for run in (2, 4)[: 1 + code % 2]
        for copy in "ab"
    ]
    return spark.createDataFrame([*rows, ("x", 9, None, *texts.values())], STORE_SCHEMA)


def made_lines():
    """Made up: two lines per listing and late file, some broken, without a code or without a run."""
    import datetime

    day = datetime.datetime(2024, 1, 1)
    lines = []
    for name in ("run=1/a", "run=2/b", "run=3/c", "run=3/d", "run=5/e", "other/f"):
        for n, code in enumerate([0, 0, 1, 2, 3, 7, 7, None], 1):
            payload = json.dumps(dict.fromkeys(FEED_KEYS) | {FEED_KEYS[0]: None if code is None else str(code), FEED_KEYS[1]: f"{name} {n}"})
            lines.append((f"landing/{name}.jsonl", n, day, payload))
        lines.append((f"landing/{name}.jsonl", 9, day, '{"cut'))
    return [*lines, *lines[:9]]


def expected(docs, lines):
    best = {}
    for r in docs.collect():
        if r.listing_code:
            best[r.listing_code] = max(best.get(r.listing_code, ((-1,), "")), ((r.run_id, True, r.doc_id, 0), r.title))
    for name, n, _, payload in lines:
        if payload != '{"cut' and "run=" in name and json.loads(payload)[FEED_KEYS[0]]:
            value, run = json.loads(payload), int(name.split("run=")[1].split("/")[0])
            code = value[FEED_KEYS[0]]
            best[code] = max(best.get(code, ((-1,), "")), ((run, False, name, n), value[FEED_KEYS[1]]))
    return sorted((code, place[0], "store" if place[1] else "late", title) for code, (place, title) in best.items())


def test_any_order_and_restart_gives_the_same_state(spark, tmp_path):
    docs, lines = made_docs(spark), made_lines()
    for seed in range(3):
        order = list(lines)
        random.Random(seed).shuffle(order)
        source, root = f"{tmp_path}/in{seed}", f"{tmp_path}/out{seed}"
        for start in range(0, len(order), 25):
            part = spark.createDataFrame(order[start : start + 25], LANDING_SCHEMA).coalesce(1)
            part.write.mode("append").parquet(source)
            if seed != 1:  # once all at once, else a restart for every part
                corrections.start_corrections(ingest.landing_stream(spark, source), docs, root).awaitTermination()
        corrections.start_corrections(ingest.landing_stream(spark, source, 1), docs, root).awaitTermination()
        table = VersionedTable(spark, f"{root}/state")
        state = table.current()
        found = [(r.listing_code, r.run_id, "store" if r.stored else "late", r.title) for r in state.collect()]
        # Copies within a run have equal insert times, so the greater document id stays.
        assert sorted(found) == expected(docs, lines)
        assert spark.read.parquet(f"{root}/quarantine").select("file_name", "line_no").distinct().count() == 6

        corrections.merge_batch(spark.createDataFrame(order[:30], LANDING_SCHEMA), 99, table, f"{root}/quarantine")
        assert VersionedTable(spark, f"{root}/state").version == table.version
