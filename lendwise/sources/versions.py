"""Versions of something fitted, such as rules or a model, and which of them is in use.

Each version is a folder of its own and never changes once written.  Putting one into
use adds an empty file whose name holds a rising number and the version's name: its
creation is atomic on every file system, so readers find either the version before or
the new one, complete in both cases.  The highest number counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendwise.sources import tables


class VersionStore:
    """The versions kept under ``root``, a folder of the caller's choice that all executors reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, version: str) -> str:
        """The folder of a version: write everything there before :meth:`use`."""
        return f"{self.root}/versions/{version}"

    def new_version(self) -> str:
        """A name that no other version has."""
        return uuid.uuid4().hex

    def used(self) -> list[str]:
        """The versions that have been put into use, the current one last."""
        folder = self._new_path(f"{self.root}/in-use")
        names = [f.getPath().getName() for f in self._files.listStatus(folder)] if self._files.exists(folder) else []
        return [name.partition("-")[2] for name in sorted(names) if not name.startswith(".")]

    def current(self) -> str | None:
        """The version in use, or None while there is none."""
        return (self.used() or [None])[-1]

    def use(self, version: str) -> None:
        """Put a complete version into use."""
        number = len(self.used()) + 1
        self._files.create(self._new_path(f"{self.root}/in-use/{number:08d}-{version}")).close()


def fitted_once(spark: SparkSession, root: str, fit: Callable[[], DataFrame]) -> DataFrame:
    """The fitted table in use under ``root``; only if there is none is it fitted, stored and put into use.

    To fit it anew, store another version and use that.
    """
    store = VersionStore(spark, root)
    if store.current() is None:
        version = store.new_version()
        tables.write_parquet(fit(), store.path(version))
        store.use(version)
    return tables.read_parquet(spark, store.path(store.current()))
