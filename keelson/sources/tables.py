"""Reading the load's tables and publishing new versions of them.

Parquet files cannot be updated in place, so every table the load changes is
kept as a sequence of immutable versions under one root folder::

    <root>/<table>/v=00000001/part-*.parquet + _SUCCESS

A version is visible once Spark's job commit has written its ``_SUCCESS``
marker, so a reader sees either the previous or the new version, never a
partial one.  A table that has not been written yet is read from its initial
source (the delivered Parquet file).  Append-only tables (staging, the execution log)
keep every committed part instead of only the newest; a part with the label
``all`` replaces the parts before it.  Labels are part of the folder name, so a part
and its label appear together.

All file-system access goes through Hadoop's ``FileSystem`` of the session, so
the same code works on local disks, HDFS and object stores.  The store assumes
a single writer per root, which is how the load is scheduled.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v="
SUCCESS = "_SUCCESS"
ALL = "all"


class _FS:
    """Thin access to the Hadoop file system behind a path."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._root = self._path(root)
        self._fs = self._root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def children(self, path: str) -> list[str]:
        p = self._path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    def delete(self, path: str) -> None:
        self._fs.delete(self._path(path), True)


def work_folder(spark: SparkSession, name: str = "keelson") -> str:
    """A fresh folder below the session's ``spark.checkpoint.dir``.

    The checkpoint folder is the shared storage the cluster names for intermediate
    data.  Where it is not set, the session's warehouse folder takes its place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        folder = work_folder(spark, "checkpoints")
        return spark.sparkContext.getCheckpointDir() or folder
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used for small derived tables (lookup members) that a plan reads many
    times, so the work that derives them runs once and a lost executor
    re-reads the checkpoint instead of recomputing it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class TableStore:
    """Versioned tables under ``root`` with initial contents from ``initial``.

    ``initial`` maps a table name to a function returning its starting
    DataFrame; the function is only called while no version has been written.
    """

    def __init__(self, spark: SparkSession, root: str, initial: Mapping[str, Callable[[], DataFrame]]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = dict(initial)
        self._fs = _FS(spark, self.root)

    # -- versions ---------------------------------------------------------
    def _dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[tuple[int, str]]:
        """Number and folder of every version, committed or not."""
        found = [(child.removeprefix(VERSION_PREFIX).partition("-")[0], child)
                 for child in self._fs.children(self._dir(name)) if child.startswith(VERSION_PREFIX)]
        return sorted((int(n), child) for n, child in found if n.isdigit())

    def committed(self, name: str) -> list[str]:
        """Paths of all committed versions, oldest first."""
        paths = [f"{self._dir(name)}/{child}" for _, child in self._versions(name)]
        return [path for path in paths if self._fs.exists(f"{path}/{SUCCESS}")]

    def parts(self, name: str) -> list[str]:
        """Committed parts of an append-only table that still count."""
        paths = self.committed(name)
        return paths[max((i for i, path in enumerate(paths) if path.endswith(f"-{ALL}")), default=0):]

    def has_part(self, name: str, label: str) -> bool:
        """Whether a part with this label was ever committed."""
        return any(path.endswith(f"-{label}") for path in self.committed(name))

    def current_path(self, name: str) -> str | None:
        committed = self.committed(name)
        return committed[-1] if committed else None

    def version_count(self, name: str) -> int:
        return len(self.committed(name))

    # -- reads ------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """Newest committed version, or the initial contents."""
        path = self.current_path(name)
        if path is None:
            return self.initial[name]()
        return self.spark.read.parquet(path)

    def read_appended(self, name: str) -> DataFrame:
        """Initial contents followed by every committed append."""
        parts = self.parts(name)
        base = self.initial[name]() if name in self.initial else None
        if not parts:
            return base
        appended = self._read_parts(name, parts, base.schema if base is not None else None)
        return appended if base is None else base.unionByName(appended)

    def read_appends(self, name: str, schema=None) -> DataFrame | None:
        """Only the rows appended through this store, or None."""
        parts = self.parts(name)
        if not parts:
            return None
        base = self.initial.get(name)
        if schema is None and base is not None:
            schema = base().schema
        return self._read_parts(name, parts, schema)

    def _read_parts(self, name: str, parts: list[str], schema=None) -> DataFrame:
        """One scan over committed parts; the version folder is not a column."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        df = reader.option("basePath", self._dir(name)).parquet(*parts)
        return df.drop(VERSION_PREFIX[:-1]) if VERSION_PREFIX[:-1] in df.columns else df

    # -- writes -----------------------------------------------------------
    def next_path(self, name: str, label: str | None = None) -> str:
        """Folder of the version that would be written next."""
        versions = self._versions(name)
        n = (versions[-1][0] + 1) if versions else 1
        return f"{self._dir(name)}/{VERSION_PREFIX}{n:08d}" + (f"-{label}" if label else "")

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None, label: str | None = None) -> str:
        """Publish ``df`` as the next version of ``name`` and return its path."""
        path = self.next_path(name, label)
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return path

    def append(self, name: str, df: DataFrame) -> str:
        """Add ``df`` as one more committed part of an append-only table."""
        return self.write(name, df)

    def scratch(self, label: str) -> str:
        """A new folder for intermediate data of this run."""
        return f"{self.root}/_scratch/{label}-{uuid.uuid4().hex[:8]}"

    def drop_scratch(self, path: str) -> None:
        """Remove a scratch folder this store handed out."""
        if path.startswith(f"{self.root}/_scratch/"):
            self._fs.delete(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A delivered table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def batch_scan(staging: DataFrame, date_col: str, batch_date) -> DataFrame:
    """Rows of one extract date; the equality reaches the Parquet scan."""
    return staging.where(F.col(date_col) == F.lit(batch_date))
