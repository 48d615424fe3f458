"""Layer tables stored as immutable, versioned folders.

A table ``<root>/<layer>/<name>`` is a set of version folders.  A write goes to a new
version folder and is complete once Spark's output committer has written ``_SUCCESS``
there, at job commit; readers take the newest complete version.  So a job stopped
part-way leaves only an incomplete version that no reader sees, a rerun simply writes
a newer complete one, and nothing is ever deleted or overwritten in place.  Pruning
old versions is left to the storage's retention policy.

Every write is held to the table's declared schema (names, order and types) and
refused when it differs.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from velomart.operators.checks import schema_matches, schema_text


#: How the name of a version ends that holds all batches before it.
_FOLDED = "-folded"


class SchemaMismatch(ValueError):
    """A DataFrame's schema differs from the declaration of the table it is written to."""


class TableStore:
    """Versioned tables of one warehouse root, in one file format (Parquet by default)."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self, layer: str, name: str) -> list[str]:
        """Paths of all complete versions, oldest first."""
        hpath, fs = self._fs(self.path(layer, name))
        if not fs.exists(hpath):
            return []
        jvm = self.spark.sparkContext._jvm
        done = []
        for status in fs.listStatus(hpath):
            p = status.getPath()
            if status.isDirectory() and p.getName().startswith("v") and \
                    fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                done.append(p.getName())
        return [f"{self.path(layer, name)}/{version}" for version in sorted(done)]

    def current_version(self, layer: str, name: str) -> str | None:
        """Path of the newest complete version, or None."""
        return (self.versions(layer, name) or [None])[-1]

    def exists(self, layer: str, name: str) -> bool:
        return self.current_version(layer, name) is not None

    def _load(self, layer: str, name: str, paths: list[str]) -> DataFrame:
        if not paths:
            raise FileNotFoundError(f"table {layer}/{name} has no complete version under {self.root}")
        return self.spark.read.format(self.fmt).load(paths)

    def read(self, layer: str, name: str) -> DataFrame:
        """The newest complete version."""
        return self._load(layer, name, self.versions(layer, name)[-1:])

    def _batches(self, layer: str, name: str) -> list[str]:
        """All complete versions from the latest folded one on."""
        versions = self.versions(layer, name)
        folded = [i for i, version in enumerate(versions) if version.endswith(_FOLDED)]
        return versions[folded[-1]:] if folded else versions

    def read_all(self, layer: str, name: str) -> DataFrame:
        """The rows of all complete versions together, for tables that grow by appended batches."""
        return self._load(layer, name, self._batches(layer, name))

    def fold(self, layer: str, name: str, reduce: Callable[[DataFrame], DataFrame]) -> str | None:
        """Store what ``reduce`` makes of all batches so far as one version, from which ``read_all`` starts.

        Returns its path, or None where there is no more than one version to read.  It
        stands in order right after the last batch that it holds, so batches begun later
        add to it.  Run it while no batch is being written.
        """
        batches = self._batches(layer, name)
        if len(batches) < 2:
            return None
        target = batches[-1].removesuffix(_FOLDED) + _FOLDED
        reduce(self._load(layer, name, batches)).write.format(self.fmt).mode("errorifexists").save(target)
        return target

    def write(self, df: DataFrame, layer: str, name: str, schema: StructType | None = None,
              tag: int | None = None, partition_by: tuple[str, ...] = ()) -> str:
        """Store ``df`` as a new version of ``layer/name``; returns the version path.

        Versions are ordered by ``tag`` (default: the current time in nanoseconds).
        """
        if schema is not None and not schema_matches(df.schema, schema):
            raise SchemaMismatch(f"{layer}/{name}: got [{schema_text(df.schema)}], "
                                 f"declared [{schema_text(schema)}]")
        version = f"v{(time.time_ns() if tag is None else tag):020d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.path(layer, name)}/{version}"
        df.write.format(self.fmt).partitionBy(*partition_by).mode("errorifexists").save(target)
        return target

    def reset(self, layers: dict[str, dict[str, StructType]]) -> list[tuple[str, str]]:
        """Make every declared table exist, typed and empty (a new empty version each)."""
        done = []
        for layer, tables in layers.items():
            for name, schema in tables.items():
                self.write(self.spark.createDataFrame([], schema), layer, name, schema)
                done.append((layer, name))
        return done
