"""Where jobs keep the tables they write.

Jobs that publish, append or stream need a folder every executor can reach. They use
the cluster's shared checkpoint folder (``spark.checkpoint.dir`` or the folder set with
``SparkContext.setCheckpointDir``). Only a local-mode session without one gets a fresh
folder under the system temp directory, because on a cluster a machine-local folder
would not be visible to the other executors.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session, set up for local sessions if missing."""
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect: only the session configuration is visible
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
        return configured.rstrip("/")
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) before running "
            "jobs that write tables"
        )
    local = tempfile.mkdtemp(prefix="rowhouse-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name`` inside the shared folder."""
    return f"{shared_dir(spark)}/rowhouse/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once to a new folder and read back: later steps start from the files, so a
    lost executor costs a re-read and no re-run."""
    path = f"{job_dir(df.sparkSession, name)}/table.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def list_folder(spark: SparkSession, path: str) -> list[str] | None:
    """Names in a folder of any Hadoop file system, or None if it doesn't exist."""
    try:
        context = spark.sparkContext
    except Exception as exc:  # Spark Connect has no file system access
        raise RuntimeError("this job needs a session that can list folders, not Spark Connect") from exc
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else None
