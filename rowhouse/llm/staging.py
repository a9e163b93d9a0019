"""Intermediate tables that outlive lost executors.

``staged`` writes a DataFrame once as Parquet under the session's shared folder and reads it
back: later steps start from the files, so a lost executor costs a re-read and no re-run.
"""

from pyspark.sql import DataFrame

from rowhouse.session import job_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    path = f"{job_dir(df.sparkSession, name)}/table.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
