"""Raw listing records of several sources side by side: merged by precedence, or compared."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowhouse.functions import text
from rowhouse.operators.pages import canonical_url
from rowhouse.schema import RAW_FIELDS

PAGE_KEY = ["run_id", "detail_url"]
FIELDS = [c for c in RAW_FIELDS if c != "detail_url"]


def by_page(records: DataFrame) -> DataFrame:
    """Records that state their run and detail page, with the canonical URL of the page."""
    stated = records.where(F.col("run_id").isNotNull() & (F.col("detail_url") != ""))
    return stated.withColumn("detail_url", canonical_url(F.col("detail_url")))


def complete_history(sources: Mapping[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """One record per run and detail page, from the first of ``sources`` that has one.

    Each source is a table with run_id and the raw fields, and the columns that order its records: a
    time, a text and a number, as far as it has them. Of several records, the greatest stays.
    ``source`` names the source, and ``n_records`` counts the page's records in all sources.
    """
    types = ["timestamp", "string", "long"]
    rows = None
    for rank, (name, (records, order)) in enumerate(sources.items()):
        place = [F.col(c).cast(t) for c, t in zip(order, types)] + [F.lit(None).cast(t) for t in types[len(order) :]]
        part = by_page(records).select(
            *PAGE_KEY,
            F.struct(F.lit(-rank).alias("rank"), *[c.alias(t) for c, t in zip(place, types)]).alias("place"),
            F.struct(F.lit(name).alias("source"), *FIELDS).alias("record"),
        )
        rows = part if rows is None else rows.unionByName(part)
    kept = rows.groupBy(*PAGE_KEY).agg(F.max_by("record", "place").alias("record"), F.count("*").alias("n_records"))
    return kept.select(*PAGE_KEY, "record.source", "n_records", *[f"record.{c}" for c in FIELDS])


def stored_by_page(docs: DataFrame) -> DataFrame:
    """The latest stored record of every run and page, with the street as extraction gives it."""
    street: Column = text.street_name(text.collapse_whitespace(text.strip_layout(F.col("street"))))
    rows = by_page(docs).withColumn("street", street)
    latest = F.max_by(F.struct(*FIELDS), F.struct("inserted_at", "doc_id"))
    return rows.groupBy(*PAGE_KEY).agg(latest.alias("stored"))


def compare_with_pages(rebuilt: DataFrame, docs: DataFrame) -> DataFrame:
    """Compare the records ``rebuilt`` from pages with the stored ``docs`` of the same runs.

    One row per run and page on either side: ``outcome`` is 'only_pages', 'only_store', 'same' or
    'changed', and ``changed_fields`` names the fields that differ (null when one side is missing).
    """
    pages = rebuilt.select(*PAGE_KEY, F.struct(*FIELDS).alias("found"))
    both = pages.join(stored_by_page(docs), PAGE_KEY, "full")
    differing = [F.when(~F.col(f"found.{c}").eqNullSafe(F.col(f"stored.{c}")), F.lit(c)) for c in FIELDS]
    changed = F.when(F.col("found").isNotNull() & F.col("stored").isNotNull(), F.array_compact(F.array(*differing)))
    outcome = (
        F.when(F.col("stored").isNull(), "only_pages")
        .when(F.col("found").isNull(), "only_store")
        .when(F.size(changed) == 0, "same")
        .otherwise("changed")
    )
    return both.select(*PAGE_KEY, outcome.alias("outcome"), changed.alias("changed_fields"))
