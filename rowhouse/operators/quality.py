"""Data-quality profiles of the listing store.

Every profile is one aggregation pass: all counts of a stage are computed by a single
``agg`` (partial aggregation on the map side, one small row to merge) and then turned
into rows with ``unpivot``, instead of one job per column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowhouse.functions import text
from rowhouse.operators import cleaning
from rowhouse.schema import CLEAN_COLUMNS

NUMERIC_TEXT = {"area_text": "Area", "bedrooms_text": "Bedrooms", "bathrooms_text": "Bathrooms"}


def any_emoji(cols: Sequence[str] = ("title", "description")) -> Column:
    """True when any of the text columns holds an emoji (null counts as none)."""
    flags = [text.contains_emoji(F.col(c)) for c in cols]
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def filter_emoji_rows(df: DataFrame, cols: Sequence[str] = ("title", "description")) -> DataFrame:
    return df.where(any_emoji(cols))


def filter_non_numeric(df: DataFrame, cols: Sequence[str] = tuple(NUMERIC_TEXT), key: str = "doc_id"):
    """One row per (record, column) whose value holds a non-digit; null and '' never match."""
    long = df.select(
        key,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
        ).alias("_kv"),
    ).select(key, "_kv.column_name", "_kv.value")
    return long.where(text.has_non_digit(F.col("value")))


def _count_rows(label_to_expr: dict[str, Column], name_col: str, value_col: str, df: DataFrame):
    counts = df.agg(*[F.count_if(e).cast("bigint").alias(k) for k, e in label_to_expr.items()])
    return counts.unpivot([], list(label_to_expr), name_col, value_col)


def null_counts(df: DataFrame, cols: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """(column_name, n_null) for each column, in one pass."""
    return _count_rows({c: F.col(c).isNull() for c in cols}, "column_name", "n_null", df)


def non_numeric_counts(df: DataFrame, cols: Sequence[str] = tuple(NUMERIC_TEXT)) -> DataFrame:
    """(column_name, n_non_numeric) for each column, in one pass."""
    exprs = {c: F.coalesce(text.has_non_digit(F.col(c)), F.lit(False)) for c in cols}
    return _count_rows(exprs, "column_name", "n_non_numeric", df)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of a column with their row counts; null is one value."""
    return df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))


def table_shape(df: DataFrame, name: str) -> DataFrame:
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).alias("n_columns"),
    )


def describe_schema(df: DataFrame) -> DataFrame:
    """(position, column_name, data_type) of a DataFrame's schema, built from metadata only."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def preview_rows(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first n rows in a stated order (ascending, nulls last), with a 1-based rank.

    ``orderBy(...).limit(n)`` is planned as a distributed top-k: each task keeps n rows.
    """
    order_by = list(order_by or df.columns)
    ordering = [F.col(c).asc_nulls_last() for c in order_by]
    top = df.orderBy(*ordering).limit(n)
    w = Window.orderBy(*ordering)
    return top.select(F.row_number().over(w).alias("rank"), *df.columns)


def null_profile(typed: DataFrame, cols: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """(stage, column_name, n_null) before and after the fills, in one pass over the
    typed rows: the filled value of a column is a ``coalesce`` with a scalar, so both
    counts are expressions over the same row."""
    filled = cleaning.fill_values(typed)
    exprs = {}
    for c in cols:
        exprs[f"before_fill|{c}"] = F.col(c).isNull()
        exprs[f"after_fill|{c}"] = filled[c].isNull()
    counts = _count_rows(exprs, "_label", "n_null", typed)
    label = F.split(F.col("_label"), r"\|")
    return counts.select(F.get(label, 0).alias("stage"), F.get(label, 1).alias("column_name"), "n_null")


def quality_report(raw: DataFrame) -> DataFrame:
    """(stage, metric, column_name, value) profile at each cleaning stage.

    raw/cleaned: emoji rows and non-numeric counts of the text columns, before and after
    text clean-up and digit keeping. typed: nulls per column, rows, columns, zero prices.
    filled: nulls per column after the fills. final: rows and columns after the price
    filter. All of it is one aggregation over the store (plus the Area median).
    """
    typed = cleaning.typed_listings(
        raw.withColumn("_emoji", any_emoji())
        .withColumn(
            "_emoji_cleaned",
            text.contains_emoji(text.clean_text(F.col("title")))
            | text.contains_emoji(text.clean_text(F.col("description"))),
        )
        .withColumns({f"_raw_{c}": F.col(c) for c in NUMERIC_TEXT}),
        keep=["_emoji", "_emoji_cleaned", *[f"_raw_{c}" for c in NUMERIC_TEXT]],
        clean_text=False,
    )
    filled = cleaning.fill_values(typed)
    metrics: dict[str, Column] = {"raw|emoji_rows|": F.col("_emoji")}
    for raw_col, name in NUMERIC_TEXT.items():
        raw_value = F.col(f"_raw_{raw_col}")
        metrics[f"raw|non_numeric|{name}"] = F.coalesce(text.has_non_digit(raw_value), F.lit(False))
    metrics["cleaned|emoji_rows|"] = F.col("_emoji_cleaned")
    for raw_col, name in NUMERIC_TEXT.items():
        metrics[f"cleaned|non_numeric|{name}"] = F.coalesce(
            text.has_non_digit(text.digits_only(F.col(f"_raw_{raw_col}"))), F.lit(False)
        )
    for c in CLEAN_COLUMNS:
        metrics[f"typed|nulls|{c}"] = F.col(c).isNull()
    metrics["typed|rows|"] = F.lit(True)
    metrics["typed|zero_price|"] = F.col("Price") == 0
    for c in CLEAN_COLUMNS:
        metrics[f"filled|nulls|{c}"] = filled[c].isNull()
    metrics["final|rows|"] = F.col("Price") != 0
    width = F.lit(len(CLEAN_COLUMNS)).cast("bigint")
    counts = typed.agg(
        *[F.count_if(e).cast("bigint").alias(k) for k, e in metrics.items()],
        width.alias("typed|columns|"),
        width.alias("final|columns|"),
    )
    names = [*metrics, "typed|columns|", "final|columns|"]
    out = counts.select(*[F.col(f"`{n}`") for n in names]).unpivot([], names, "_label", "value")
    label = F.split(F.col("_label"), r"\|")
    return out.select(
        F.get(label, 0).alias("stage"),
        F.get(label, 1).alias("metric"),
        F.nullif(F.get(label, 2), F.lit("")).alias("column_name"),
        F.col("value").cast("bigint").alias("value"),
    )
