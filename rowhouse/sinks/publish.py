"""Publishing several tables, reporting each outcome.

Every table is attempted even when another one fails; the report says which writes
completed, how many rows each target holds afterwards and the error of any failure.
The writes are independent Spark jobs, so they are submitted concurrently (each from
its own Python thread, which PySpark maps to its own JVM thread) and share the cluster.
"""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("ok", T.BooleanType(), False),
        T.StructField("rows_written", T.LongType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)


def _publish_one(name: str, df: DataFrame, write, count_target) -> tuple:
    try:
        write(name, df)
        return (name, True, int(count_target(name)), None)
    except Exception as exc:  # one failed table must not stop the others
        return (name, False, None, f"{type(exc).__name__}: {exc}")


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    write: Callable[[str, DataFrame], None],
    count_target: Callable[[str], int],
    raise_on_failure: bool = False,
    max_concurrent: int = 4,
) -> DataFrame:
    """Write each table with ``write(name, df)`` and report (table_name, ok, rows_written, error).

    ``count_target(name)`` counts the rows the target holds after a successful write.
    With ``raise_on_failure`` the call raises after trying every table. Rows of the
    report follow the order of ``tables``.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(max_concurrent, len(tables)))) as pool:
        futures = [pool.submit(_publish_one, name, df, write, count_target) for name, df in tables.items()]
        report = [f.result() for f in futures]
    if raise_on_failure and not all(r[1] for r in report):
        failed = [r[0] for r in report if not r[1]]
        raise RuntimeError(f"tables not published: {failed}")
    return spark.createDataFrame(report, REPORT_SCHEMA)
