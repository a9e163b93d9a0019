"""Crawl-history analytics over the listing store.

The store is append-only: each crawl run inserts every listing it saw, so a listing
code recurs once per run (and sometimes twice within a run). These operators turn that
log into per-listing and per-run views. All of them aggregate with ``groupBy`` first
(partial aggregation on the map side), so a listing that recurs in every run, or a run
that holds most rows, is reduced before any shuffle; windows only ever see one row
per (listing, run) or per run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowhouse.functions.keys import fingerprint
from rowhouse.functions.values import parse_price
from rowhouse.schema import RAW_FIELDS


def dedupe_store_records(docs: DataFrame) -> DataFrame:
    """One row per group of copies (same run and all 13 raw fields; nulls equal).

    Keeps the smallest doc_id of the group, its run_id and listing_code, and the group
    size. Records of different runs are never copies. Records are grouped by run and a
    SHA-256 fingerprint of the 13 fields, so the shuffle carries 32 bytes per record
    instead of the listing text.
    """
    keyed = docs.select(
        "run_id", "doc_id", "listing_code", fingerprint(*[F.col(c) for c in RAW_FIELDS]).alias("_fp")
    )
    return keyed.groupBy("run_id", "_fp").agg(
        F.min("doc_id").alias("doc_id"),
        F.any_value("listing_code").alias("listing_code"),
        F.count(F.lit(1)).alias("n_copies"),
    ).select("doc_id", "run_id", "listing_code", "n_copies")


def listing_presence(docs: DataFrame) -> DataFrame:
    """Per listing code: first/last run, distinct runs, records, first/last insert time."""
    coded = docs.where(F.col("listing_code").isNotNull())
    # Reduce to one row per (code, run) first, so counting distinct runs needs no
    # per-code set in memory.
    per_run = coded.groupBy("listing_code", "run_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("inserted_at").alias("_first"),
        F.max("inserted_at").alias("_last"),
    )
    return per_run.groupBy("listing_code").agg(
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
        F.count(F.lit(1)).alias("n_runs"),
        F.sum("_n").cast("bigint").alias("n_records"),
        F.min("_first").alias("first_inserted_at"),
        F.max("_last").alias("last_inserted_at"),
    )


def latest_per_run_price(docs: DataFrame) -> DataFrame:
    """(listing_code, run_id, price): parsed price of the run's latest record of the code.

    The latest record is the one with the greatest inserted_at, ties by greatest doc_id;
    ``max_by`` keeps it with partial aggregation.
    """
    coded = docs.where(F.col("listing_code").isNotNull())
    return coded.groupBy("listing_code", "run_id").agg(
        F.max_by(parse_price(F.col("price_text")), F.struct("inserted_at", "doc_id")).alias("price")
    )


def price_change_history(docs: DataFrame) -> DataFrame:
    """Rows where a listing's price differs (null-safe) from its previous stored run."""
    per_run = latest_per_run_price(docs)
    w = Window.partitionBy("listing_code").orderBy("run_id")
    with_prev = per_run.select(
        "listing_code",
        "run_id",
        F.lag("run_id").over(w).alias("prev_run_id"),
        F.lag("price").over(w).alias("prev_price"),
        "price",
    )
    changed = with_prev.where(
        F.col("prev_run_id").isNotNull() & ~F.col("price").eqNullSafe(F.col("prev_price"))
    )
    return changed.select("listing_code", "run_id", "prev_run_id", "prev_price", "price")


def new_and_delisted_per_run(docs: DataFrame) -> DataFrame:
    """Per run present: distinct codes, codes first seen, codes gone since the previous run.

    Each (code, run) pair is tagged with the code's first run and with the next run in
    which the code appears; a code is gone at run r when it was present at the previous
    run p and its next appearance after p is not r. Runs are few, so the run-level window
    works on one row per run.
    """
    pairs = docs.where(F.col("listing_code").isNotNull()).select("listing_code", "run_id").distinct()
    runs = pairs.select("run_id").distinct()
    run_order = Window.orderBy("run_id")
    run_seq = runs.select("run_id", F.lead("run_id").over(run_order).alias("next_run"))

    by_code = Window.partitionBy("listing_code").orderBy("run_id")
    tagged = pairs.select(
        "listing_code",
        "run_id",
        F.min("run_id").over(Window.partitionBy("listing_code")).alias("first_run"),
        F.lead("run_id").over(by_code).alias("next_seen"),
    )
    # A code present at run p and not at the following run contributes one 'gone' to
    # that following run.
    # Counted per run and next appearance first, so that only these few rows are joined.
    gone = (
        tagged.groupBy("run_id", "next_seen")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(run_seq, "run_id")
        .where(
            F.col("next_run").isNotNull()
            & (F.col("next_seen").isNull() | (F.col("next_seen") != F.col("next_run")))
        )
        .groupBy(F.col("next_run").alias("run_id"))
        .agg(F.sum("_n").alias("n_gone"))
    )
    listed = tagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_listed"),
        F.count_if(F.col("run_id") == F.col("first_run")).alias("n_new"),
    )
    return listed.join(gone, "run_id", "left").select(
        "run_id",
        "n_listed",
        F.col("n_new").cast("bigint").alias("n_new"),
        F.coalesce(F.col("n_gone"), F.lit(0)).cast("bigint").alias("n_gone"),
    )


def approx_distinct_codes_per_run(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct listing codes per run (relative SD ``rsd``)."""
    return docs.groupBy("run_id").agg(
        F.approx_count_distinct("listing_code", rsd).cast("bigint").alias("n_codes_approx")
    )


def crawl_run_yield(runs: DataFrame, docs: DataFrame, pages: DataFrame) -> DataFrame:
    """Per crawl run: stored records and codes, page fetches, successes and failures.

    Both fact tables are aggregated to one row per run before joining the run table.
    """
    doc_counts = (
        docs.groupBy("run_id", "listing_code")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("run_id")
        .agg(
            F.sum("_n").cast("bigint").alias("n_records"),
            F.count("listing_code").alias("n_codes"),
        )
    )
    page_counts = pages.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(F.col("http_status") == 200).alias("n_ok"),
    )
    out = runs.select("run_id", "status").join(doc_counts, "run_id", "left").join(
        page_counts, "run_id", "left"
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "run_id",
        "status",
        F.coalesce("n_records", zero).alias("n_records"),
        F.coalesce("n_codes", zero).alias("n_codes"),
        F.coalesce("n_fetches", zero).alias("n_fetches"),
        F.coalesce(F.col("n_ok").cast("bigint"), zero).alias("n_ok"),
        F.coalesce(F.col("n_fetches") - F.col("n_ok"), zero).cast("bigint").alias("n_failed"),
    )


def latest_records(docs: DataFrame, keys: Sequence[str] = ("listing_code",)) -> DataFrame:
    """Per listing code, or other ``keys``, the stored record with the greatest (inserted_at, doc_id).

    The latest record is found on these columns alone, so texts of superseded records
    are never aggregated. Records with a null key are left out; of repeated records one stays.
    """
    keyed = docs.dropna(subset=list(keys))
    place = F.struct("inserted_at", "doc_id")
    latest = keyed.groupBy(*[F.col(k).alias(f"_latest_{k}") for k in keys]).agg(F.max(place).alias("_latest"))
    # Nothing comes after the latest, so >= means equal. As no join key, it leaves the rows
    # dealt by key, and taking one of repeated records needs no further shuffle.
    same = [F.col(k) == F.col(f"_latest_{k}") for k in keys]
    return keyed.join(latest, [*same, place >= F.col("_latest")], "left_semi").dropDuplicates(list(keys))


def listing_lifetime(docs: DataFrame) -> DataFrame:
    """Per listing code: first and last run, runs present, runs missed in between, whether
    it is still listed in the latest stored run, and days between first and last insert.

    Runs are numbered by their order among all stored runs; the numbers (one for each run)
    reach the codes as a single map, so codes are never shuffled by run.
    """
    pairs = docs.where(F.col("listing_code").isNotNull()).groupBy("listing_code", "run_id").agg(
        F.min("inserted_at").alias("_first"), F.max("inserted_at").alias("_last")
    )
    runs = docs.select("run_id").distinct()
    numbered = runs.select("run_id", F.row_number().over(Window.orderBy("run_id")).alias("_pos"))
    latest = runs.agg(F.max("run_id").alias("_latest"))
    numbers = numbered.where("run_id IS NOT NULL").agg(
        F.map_from_entries(F.collect_list(F.struct("run_id", "_pos"))).alias("_numbers")
    )
    per_code = pairs.where("run_id IS NOT NULL").groupBy("listing_code").agg(
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
        F.count(F.lit(1)).alias("n_runs"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    number = numbers.select("_numbers").scalar()
    between = F.element_at(number, F.col("last_run_id")) - F.element_at(number, F.col("first_run_id"))
    return per_code.select(
        "listing_code",
        "first_run_id",
        "last_run_id",
        "n_runs",
        (between + 1 - F.col("n_runs")).cast("bigint").alias("n_missed_runs"),
        (F.col("last_run_id") == latest.select("_latest").scalar()).alias("still_listed"),
        ((F.unix_micros("_last") - F.unix_micros("_first")) / 8.64e10).alias("days_listed"),
    )


POSTING_KEY = ["Title", "Street_Name", "District", "City", "Area"]


def reposted_listings(typed_with_run: DataFrame) -> DataFrame:
    """Postings stored under more than one listing code in the same run.

    A posting is (run_id, cleaned Title, Street_Name, District, City, stored Area), nulls
    equal. Returns one row per (posting, listing code) with the posting's number of
    distinct codes, never pairs of codes. Codes are counted per posting with partial
    aggregation, and the per-posting counts (one row per posting) are joined back.
    """
    keys = ["run_id", *POSTING_KEY]
    coded = typed_with_run.where(F.col("Property_ID").isNotNull())
    per_code = coded.groupBy(*keys, "Property_ID").agg(F.count(F.lit(1)).alias("n_records"))
    per_posting = per_code.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_codes")).where(F.col("n_codes") > 1)
    renamed = per_posting.select(*[F.col(k).alias(f"_p_{k}") for k in keys], "n_codes")
    cond = [F.col(k).eqNullSafe(F.col(f"_p_{k}")) for k in keys]
    joined = per_code.join(renamed, cond, "inner")
    return joined.select(*keys, "Property_ID", "n_records", "n_codes")
