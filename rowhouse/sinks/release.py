"""Releases: several tables that switch to their new versions together.

Every release writes its tables to new folders and then one small manifest that names them.
Readers go by the latest complete manifest, so they see either all old tables or all new ones, and
a write that fails halfway leaves the earlier release as it was.
"""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowhouse.session import list_folder
from rowhouse.sinks.files import write_table

MANIFEST = "release long, label string, table_name string, path string, rows_held long"
Reader = Callable[[SparkSession, str], DataFrame]


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


class Releases:
    """The releases kept under ``root``. ``formats`` has a writer and a reader for each table that
    is not stored as Parquet."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        formats: Mapping[str, tuple[Callable[[DataFrame, str], None], Reader]] | None = None,
    ):
        self.spark, self.root = spark, root.rstrip("/")
        self.formats = dict(formats or {})

    def _complete(self) -> list[str]:
        folder = f"{self.root}/manifests"
        names = sorted(list_folder(self.spark, folder) or [])
        return [f"{folder}/{name}" for name in names if "_SUCCESS" in (list_folder(self.spark, f"{folder}/{name}") or [])]

    def manifests(self) -> DataFrame:
        """One row per table of every complete release."""
        paths = self._complete()
        reader = self.spark.read.schema(MANIFEST)
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], MANIFEST)

    def latest(self) -> int:
        """Number of the latest complete release, 0 if there is none."""
        return max((int(path.rsplit("/", 1)[1]) for path in self._complete()), default=0)

    def read(self, name: str, release: int | None = None) -> DataFrame:
        """A table of the given complete release, by default the latest."""
        number = release or self.latest()
        rows = self.manifests().where((F.col("release") == number) & (F.col("table_name") == name)).collect()
        if not rows:
            raise LookupError(f"release {number} under {self.root} has no table {name}")
        return self._reader(name)(self.spark, rows[0].path)

    def _reader(self, name: str) -> Reader:
        return self.formats.get(name, (write_table, read_parquet))[1]

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        label: str = "",
        also: Mapping[str, DataFrame] | None = None,
        check: Callable[[Mapping[str, DataFrame]], None] | None = None,
    ) -> int:
        """Write ``tables``, switch to them and return the number of the release.

        ``check`` sees the tables as written and raises an error to stop the release. The manifest
        also counts the rows of ``also``, tables that lie elsewhere.
        """
        number = self.latest() + 1
        folder = f"{self.root}/tables/{number:06d}-{uuid.uuid4().hex[:8]}"
        written = {}
        for name, df in tables.items():
            path = f"{folder}/{name}"
            self.formats.get(name, (write_table, read_parquet))[0](df, path)
            written[name] = self._reader(name)(self.spark, path)
        if check:
            check(written)
        rows = [(number, label, name, f"{folder}/{name}", df.count()) for name, df in written.items()]
        rows += [(number, label, name, None, df.count()) for name, df in (also or {}).items()]
        write_table(self.spark.createDataFrame(rows, MANIFEST).coalesce(1), f"{self.root}/manifests/{number:06d}")
        return number
