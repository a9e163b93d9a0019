"""Raw listing records -> typed, cleaned, imputed listings.

The stages follow the order of the cleaning job, and each is exposed so that quality
reports can profile the table between them:

* ``drop_columns`` / ``rename_columns`` – store bookkeeping out, published names in.
* ``typed_listings`` – text clean-up, digit keeping, price parsing, casts, dates and the
  legal-status prefix (the 12 published columns, nothing filled yet).
* ``fill_missing`` – Area from the median, rooms to 0, legal status to 'Unknown'.
* ``filter_priced`` – drop rows whose price is 0 or null.

``clean_listings`` chains them into one lazy plan. The only shuffle is the median's
histogram; the median reaches the row-level plan as a scalar subquery, i.e. a one-row
broadcast.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowhouse.functions import text, values
from rowhouse.operators.medians import global_lower_median
from rowhouse.schema import CLEAN_COLUMNS, ENGLISH_NAMES

STORE_ONLY = ("doc_id", "detail_url", "run_id", "inserted_at")


class Reading(NamedTuple):
    """How raw texts are read. The defaults drop prices such as '2,5 tỷ', read '52,5 m²' as 525
    and delete slashes and separate accents."""

    decimals: bool = False
    trim_legal: bool = False
    extra_letters: str = ""


DEFAULT_READING = Reading()
#: Keeps decimal prices and areas, '/' in texts and accents stored apart from their letters.
RECOVERING = Reading(decimals=True, trim_legal=True, extra_letters="/" + "".join(map(chr, range(0x300, 0x370))))


def drop_columns(df: DataFrame, names: Iterable[str] = STORE_ONLY) -> DataFrame:
    """Drop columns by name, ignoring case, and ignoring names that are absent."""
    wanted = {n.lower() for n in names}
    return df.select(*[c for c in df.columns if c.lower() not in wanted])


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = ENGLISH_NAMES) -> DataFrame:
    """Rename columns, matching the old names without regard to case."""
    lower = {k.lower(): v for k, v in mapping.items()}
    return df.select(*[F.col(c).alias(lower.get(c.lower(), c)) for c in df.columns])


def typed_columns(
    raw: DataFrame, clean_text: bool = True, reading: Reading = DEFAULT_READING
) -> dict[str, Column]:
    """The 12 published columns computed from the raw fields, before any fill.

    ``clean_text=False`` leaves Title and Description as stored; text cleaning maps null
    to null and text to text, so profiles that only count nulls skip the regex pass.
    """
    price = values.parse_price_decimal if reading.decimals else values.parse_price
    area = values.area_decimal if reading.decimals else values.area_from_digits

    def tidy(c: Column) -> Column:
        return text.keep_allowed_chars(c, reading.extra_letters) if clean_text else c

    return {
        "Property_ID": F.col("listing_code"),
        "Title": tidy(F.col("title")),
        "Street_Name": F.col("street"),
        "District": F.col("district"),
        "City": F.col("city"),
        "Area": area(F.col("area_text")),
        "Price": price(F.col("price_text")),
        "Legal_Status": text.legal_status_prefix(F.col("legal_text"), trim=reading.trim_legal),
        "Bedrooms": values.rooms_from_digits(F.col("bedrooms_text")),
        "Bathrooms": values.rooms_from_digits(F.col("bathrooms_text")),
        "Posted_Date": values.parse_posted_date(F.col("posted_text")),
        "Description": tidy(F.col("description")),
    }


def typed_listings(
    raw: DataFrame,
    keep: Iterable[str] = (),
    clean_text: bool = True,
    reading: Reading = DEFAULT_READING,
) -> DataFrame:
    """Typed listing table (12 columns, after ``keep``), nothing filled or filtered.

    The store id, detail link and store bookkeeping are dropped first (unless named
    in ``keep``).
    """
    keep = list(keep)
    base = drop_columns(raw, [c for c in STORE_ONLY if c not in keep])
    cols = typed_columns(base, clean_text, reading)
    return base.select(*keep, *[expr.alias(name) for name, expr in cols.items()])


def fill_values(
    typed: DataFrame,
    median_area: DataFrame | None = None,
    label: str = "Unknown",
    zero_cols: Iterable[str] = ("Bedrooms", "Bathrooms"),
    unknown_cols: Iterable[str] = ("Legal_Status",),
) -> dict[str, Column]:
    """The filled value of each column as expressions over ``typed``: Area from the
    median (a one-row DataFrame, default the exact lower median of ``typed.Area``),
    ``zero_cols`` with 0 and ``unknown_cols`` with ``label``; other columns map to
    themselves. Empty text is not missing and stays as it is."""
    if median_area is None:
        median_area = global_lower_median(typed, "Area", "median_area")
    median = median_area.select(F.col(median_area.columns[0]).cast("float")).scalar()
    out = {c: F.col(c) for c in typed.columns}
    if "Area" in out:
        out["Area"] = F.coalesce(F.col("Area"), median)
    for c in zero_cols:
        out[c] = F.coalesce(F.col(c), F.lit(0))
    for c in unknown_cols:
        out[c] = F.coalesce(F.col(c), F.lit(label))
    return out


def fill_missing(
    typed: DataFrame,
    median_area: DataFrame | None = None,
    label: str = "Unknown",
    zero_cols: Iterable[str] = ("Bedrooms", "Bathrooms"),
    unknown_cols: Iterable[str] = ("Legal_Status",),
) -> DataFrame:
    """Fill null Area with the median, ``zero_cols`` with 0 and ``unknown_cols`` with
    ``label`` (see ``fill_values``)."""
    filled = fill_values(typed, median_area, label, zero_cols, unknown_cols)
    return typed.select(*[filled[c].alias(c) for c in typed.columns])


def filter_priced(df: DataFrame, col: str = "Price") -> DataFrame:
    """Keep rows whose price is neither 0 nor null; negative prices stay."""
    return df.where(F.col(col) != 0)


def clean_listings(raw: DataFrame, reading: Reading = DEFAULT_READING) -> DataFrame:
    """Raw records -> the 12-column clean listing table.

    The Area median is taken over every input row, before the price filter.
    """
    typed = typed_listings(raw, reading=reading)
    return filter_priced(fill_missing(typed)).select(*CLEAN_COLUMNS)
