"""Jobs that write to a lasting target, and the reading that recovers damaged listings."""

import pytest

from rowhouse.operators import cleaning
from rowhouse.plans import feeds, landing, snapshot
from rowhouse.schema import RAW_FIELDS


def test_second_call_replaces_feeds_and_tables(spark, small_dir, tmp_path):
    for job in (feeds.export_feeds, feeds.publish_relational_tables):
        first = sorted(job(spark, small_dir, str(tmp_path)).collect())
        assert sorted(job(spark, small_dir, str(tmp_path)).collect()) == first


def test_snapshot_merges_into_what_is_there(spark, small_dir, tmp_path):
    first = snapshot.latest_listing_snapshot(spark, small_dir, str(tmp_path)).collect()
    again = snapshot.latest_listing_snapshot(spark, small_dir, str(tmp_path)).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert snapshot.VersionedTable(spark, str(tmp_path)).version == 2


def test_ingest_resumes_without_repeating_lines(spark, small_dir, tmp_path):
    sizes = []
    for _ in range(2):
        paths = landing.run_ingest(spark, small_dir, str(tmp_path))
        sizes.append(spark.read.parquet(paths.store).count())
    assert sizes[0] == sizes[1] > 0


def test_results_follow_a_replaced_table(spark, small_dir, tmp_path):
    """Without a target, a second call reads the table as it is now."""
    for name, job, few in (
        ("landing_records", landing.stream_ingest_listings, "line_no <= 3"),
        ("listing_docs", snapshot.latest_listing_snapshot, "hash(listing_code) % 2 = 0"),
    ):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        path = f"{tmp_path}/{name}.parquet"
        sizes = []
        for part in (rows, rows.filter(few)):
            part.write.mode("overwrite").parquet(path)
            sizes.append(job(spark, str(tmp_path)).count())
        assert sizes[0] > sizes[1] > 0


def test_recovering_reading(spark):
    values = dict.fromkeys(RAW_FIELDS) | {
        "title": "hẻm 12/3 é ☀", "price_text": "2,5 tỷ", "area_text": "52,5 m²", "legal_text": "Sổ đỏ / Sổ hồng",
    }
    raw = spark.createDataFrame([tuple(values.values())], ", ".join(f"{c} string" for c in RAW_FIELDS))
    assert cleaning.clean_listings(raw).count() == 0
    row = cleaning.clean_listings(raw, cleaning.RECOVERING).first()
    assert (row["Title"], row["Price"], row["Area"], row["Legal_Status"]) == ("hẻm 12/3 é ", 2_500_000_000, 52.5, "Sổ đỏ")
