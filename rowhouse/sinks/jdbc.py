"""Relational database sink over JDBC.

Connection settings (URL, user, password, driver) always come from the caller; nothing
is hard-coded. Writes are batched per partition by Spark's JDBC writer.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    mode: str = "overwrite",
    batch_size: int = 10_000,
) -> None:
    """Replace (or append to) one database table with ``df``."""
    props = dict(properties)
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url=url, table=table, mode=mode, properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str]) -> DataFrame:
    return spark.read.jdbc(url=url, table=table, properties=dict(properties))
