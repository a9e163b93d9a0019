"""Tables that switch together, the repeatable crawl cycle and listings with checked keys."""

import pytest
from pyspark.sql import functions as F

from rowhouse.plans import cycle, keyed
from rowhouse.sinks.release import Releases
from rowhouse.sources.tables import crawl_pages, listing_docs


def test_failed_release_leaves_the_earlier_one(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    with pytest.raises(LookupError):
        releases.read("a")
    releases.publish({"a": spark.range(3), "b": spark.range(4)})
    broken = spark.range(5).select(F.when(F.col("id") >= 0, F.raise_error(F.lit("stop"))).alias("id"))

    def refuse(tables):
        raise ValueError("check failed")

    for change in ({"tables": {"a": spark.range(7), "b": broken}}, {"tables": {"a": spark.range(7), "b": spark.range(8)}, "check": refuse}):
        with pytest.raises(Exception, match="stop|check failed"):
            releases.publish(**change)
        assert (releases.read("a").count(), releases.read("b").count(), releases.latest()) == (3, 4, 1)
    assert releases.publish({"a": spark.range(1), "b": spark.range(0)}) == 2
    assert (releases.read("a").count(), releases.read("b").count(), releases.read("b", 1).count()) == (1, 0, 4)


def test_stopped_cycle_goes_on(spark, small_dir, tmp_path, monkeypatch):
    whole = sorted(map(tuple, cycle.crawl_cycle_refresh(spark, small_dir, str(tmp_path / "whole")).collect()))
    runs = sorted({run for run, *_ in whole})
    held = {(run, target): n for run, target, n in whole}
    assert len(runs) == 2 and len(whole) == 14
    stored = listing_docs(spark, small_dir).count()
    assert held[runs[1], "store"] == stored + held[runs[0], "csv_feed"] + held[runs[1], "csv_feed"]
    assert all(held[run, "csv_feed"] == held[run, "json_feed"] for run in runs)

    publish, calls = Releases.publish, []

    def stops_once(self, *args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return publish(self, *args, **kwargs)

    monkeypatch.setattr(Releases, "publish", stops_once)
    again = str(tmp_path / "stopped")
    with pytest.raises(RuntimeError, match="stopped"):
        cycle.crawl_cycle_refresh(spark, small_dir, again)
    for expected_calls in (3, 3):
        assert sorted(map(tuple, cycle.crawl_cycle_refresh(spark, small_dir, again).collect())) == whole
        assert len(calls) == expected_calls


def test_crawl_without_records_leaves_empty_feeds(spark, small_dir, tmp_path):
    job = cycle.CrawlCycle(spark, str(tmp_path))
    job.start_store(listing_docs(spark, small_dir))
    job.refresh(1, crawl_pages(spark, small_dir).where("http_status = 503"))
    held = {row.target: row.rows_held for row in job.finished().collect()}
    assert held["csv_feed"] == held["json_feed"] == 0 and held["store"] == listing_docs(spark, small_dir).count()
    assert job.releases.read("csv_feed").count() == 0 and held["property"] > 0


def test_keyed_releases(spark, small_dir):
    rows = keyed.publish_keyed_release(spark, small_dir).persist()
    assert rows.groupBy("release", "Property_ID").count().where("count > 1").isEmpty()
    assert {r.release for r in rows.select("release").distinct().collect()} == {1, 2}
    places = rows.select("Location_ID", "District", "City", "Street_Name").distinct()
    assert places.count() == places.select("Location_ID").distinct().count() == places.drop("Location_ID").distinct().count()


def test_broken_keys_stop_a_release(spark):
    def tables(**changed):
        good = {"property": [("1",)], "location": [(5,)], "listing": [("1", 5)]} | changed
        schemas = {"property": "Property_ID string", "location": "Location_ID long", "listing": "Property_ID string, Location_ID long"}
        return {name: spark.createDataFrame(rows, schemas[name]) for name, rows in good.items()}

    keyed.check_keys(tables())
    for changed in ({"property": [("1",), ("1",)]}, {"location": [(6,)]}, {"listing": [("2", 5)]}, {"property": [("1",), ("2",)]}, {"location": [(5,), (None,)]}):
        with pytest.raises(ValueError):
            keyed.check_keys(tables(**changed))
