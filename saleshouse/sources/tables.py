"""Stored tables with catalog names, in two layouts.

Parquet has no transactions, and overwriting a folder that the same plan reads destroys the data.

- :class:`StoredTable` (gold tables) is a folder of numbered versions, ``<root>/v000001``,
  ``v000002``, ...; a version counts once Spark's committer has written its ``_SUCCESS`` marker. Writing
  writes the next version and then re-points the catalog name at it, so readers of the old version are
  never cut off, and a failed write leaves the previous version current.
- :class:`KeyRangeTable` (silver tables) is partitioned by ranges of the business key, and a load
  replaces only the partitions it touches, staged first and then swapped in with a dynamic partition
  overwrite; commit markers record each completed load.

Only one writer per table is supported (one load job per feed).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{6,})(?:-(.*))?$")


def shared_folder(spark: SparkSession) -> str:
    """The folder shared by the cluster for durable intermediate data.

    This is the session's ``spark.checkpoint.dir``. Only a local session without one gets a private
    temporary folder; on a cluster each executor would write to its own disk there, so that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            # Set after the context started: DataFrame.checkpoint needs the context to know it too.
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="saleshouse-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def workspace_for(spark: SparkSession, label: str, source: str) -> str:
    """A folder in the shared folder that belongs to one warehouse, named by a digest of its source."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_folder(spark)}/saleshouse/{label}-{digest}"


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder in the shared one for copies that one step needs, removed when the step is done.

    If the step fails the folder stays, since it may hold the only copy of rows that were being replaced.
    """
    path = f"{shared_folder(spark)}/saleshouse/staging/{uuid.uuid4().hex}"
    yield path
    fs, folder = hadoop_path(spark, path)
    fs.delete(folder, True)


# Committed versions per table folder, with the folder's modification time when they were listed.
_LISTINGS: dict[str, tuple[int, list[tuple[int, str, str]]]] = {}


class StoredTable:
    """A table stored as numbered Parquet versions under ``root``, optionally named in the catalog."""

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name

    # -- versions -------------------------------------------------------------------------------
    def _committed(self) -> list[tuple[int, str, str]]:
        """(number, tag, folder) of every committed version, oldest first.

        The listing is remembered per table folder together with the folder's modification time, which
        changes when a version folder is added; a listing whose newest folder is not committed yet (a
        write in progress) is not remembered.
        """
        fs, hpath = hadoop_path(self.spark, self.root)
        if not fs.exists(hpath):
            return []
        stamp = fs.getFileStatus(hpath).getModificationTime()
        remembered = _LISTINGS.get(self.root)
        if remembered is not None and remembered[0] == stamp:
            return remembered[1]
        found, pending = [], False
        for status in fs.listStatus(hpath):
            folder = status.getPath().getName()
            m = _VERSION.match(folder) if status.isDirectory() else None
            if not m:
                continue
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append((int(m.group(1)), m.group(2) or "", folder))
            else:
                pending = True
        found.sort()
        if not pending:
            _LISTINGS[self.root] = (stamp, found)
        return found

    def current_path(self) -> str | None:
        """Location of the newest committed version, or None before the first write."""
        versions = self._committed()
        return f"{self.root}/{versions[-1][2]}" if versions else None

    def current_tag(self) -> str | None:
        versions = self._committed()
        return versions[-1][1] if versions else None

    def path_for_tag(self, tag: str) -> str | None:
        found = [f for _, t, f in self._committed() if t == tag]
        return f"{self.root}/{found[-1]}" if found else None

    def exists(self) -> bool:
        return self.current_path() is not None

    def read(self) -> DataFrame | None:
        """The current version; None when the table was never written (the first load)."""
        path = self.current_path()
        return None if path is None else self.spark.read.parquet(path)

    # -- writes ---------------------------------------------------------------------------------
    def write(self, df: DataFrame, *, evolve: bool = False, tag: str = "", folders: str | None = None) -> str:
        """Replace the table's contents with ``df`` as a new version and return its location.

        With ``evolve``, columns that the current version has and ``df`` lacks are kept, null in every
        new row, and new columns are added at the end. ``folders`` names a column whose values get a
        folder each; Spark splits the writing of large ones over several tasks.
        """
        if evolve:
            previous = self.read()
            if previous is not None:
                df = previous.limit(0).unionByName(df, allowMissingColumns=True)
                df = df.select(*previous.columns, *[c for c in df.columns if c not in previous.columns])
        versions = self._committed()
        number = (versions[-1][0] + 1) if versions else 1
        folder = f"v{number:06d}" + (f"-{tag}" if tag else "")
        path = f"{self.root}/{folder}"
        if folders:
            df.hint("rebalance", folders).write.mode("errorifexists").partitionBy(folders).parquet(path)
        else:
            df.write.mode("errorifexists").parquet(path)
        _LISTINGS.pop(self.root, None)
        if self.name and folders:
            register_folders(self.spark, self.name, path, df.schema, folders)
        elif self.name:
            register(self.spark, self.name, path)
        return path


# Locations this process has bound names to; saves a catalog round trip when nothing changed.
_BOUND: dict[tuple[str, str], str] = {}


def register(spark: SparkSession, name: str, path: str) -> None:
    """Give the table at ``path`` the catalog name ``name``; re-point the name if it exists elsewhere.

    ``name`` may be qualified with a database, which is created when missing. Registering the same
    location again changes nothing.
    """
    memo = (spark.sparkContext.applicationId, name)
    if _BOUND.get(memo) == path and spark.catalog.tableExists(name):
        return
    if "." in name:
        database = name.split(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    quoted = ".".join(f"`{part}`" for part in name.split("."))
    location = path.replace("'", "\\'")
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted} USING parquet LOCATION '{location}'")
    else:
        current = catalog_location(spark, name)
        if current is None or current.rstrip("/") != _qualified(spark, path).rstrip("/"):
            spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{location}'")
            spark.sql(f"REFRESH TABLE {quoted}")
    _BOUND[memo] = path


def register_folders(spark: SparkSession, name: str, path: str, schema: T.StructType, folders: str) -> None:
    """Give the catalog name ``name`` to a table at ``path`` that has one folder per value of ``folders``.

    A name that stands for an earlier version is bound anew, because its list of folders belongs to that one. Only the
    name goes; the files of a table with a stated location stay.
    """
    if catalog_location(spark, name) is not None:
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({fields}) USING parquet PARTITIONED BY ({folders}) LOCATION '{location}'")
    spark.catalog.recoverPartitions(name)


def _qualified(spark: SparkSession, path: str) -> str:
    fs, hpath = hadoop_path(spark, path)
    return str(fs.makeQualified(hpath))


def catalog_location(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    quoted = ".".join(f"`{part}`" for part in name.split("."))
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted}").collect()
    found = [r["data_type"] for r in rows if r["col_name"] == "Location"]
    return found[0] if found else None


def intervals(numbers: Sequence[int], most: int) -> list[tuple[int, int]]:
    """At most ``most`` intervals that hold all the numbers and leave out the widest gaps between them."""
    ordered = sorted(numbers)
    gaps = sorted(zip(ordered, ordered[1:]), key=lambda pair: pair[0] - pair[1])[:most - 1]
    cuts = sorted(pair for pair in gaps if pair[1] - pair[0] > 1)
    return list(zip(ordered[:1] + [b for _, b in cuts], [a for a, _ in cuts] + ordered[-1:]))


class KeyRangeTable:
    """A table partitioned by ranges of a numeric business key; a load replaces only the ranges it
    touches.

    Rows with a key live in ``<root>/data/keyless_load=0/key_range=<n>/`` with ``n = floor(key / width)``.
    Rows without a key never match anything, so each load puts its own in ``keyless_load=<load number>``.
    Unless given, the width comes from the first load: about ``ROWS_PER_RANGE`` rows a range where most
    keys lie, and at most four times as many ranges as that makes over all keys, so ids that are spread
    out don't scatter the table. A load stages its merged rows in the shared folder and then
    replaces the partitions it wrote with a dynamic partition overwrite, so a batch that touches a few
    key ranges rewrites only those, however large the table grows. Keys that grow over time (order and
    customer ids) put new rows in the newest ranges; a correction rewrites the range of the corrected key.

    Each completed load leaves a commit marker ``<root>/_commits/c<seq>.<mark>.<width>.<tag>`` holding the
    table's high-water mark (the greatest ingestion time it has taken in) and a tag of its input. The
    next load starts after the committed mark. A load interrupted before its marker is done again under
    the same load number: it rewrites the same partitions with the same rows, so nothing is doubled.
    """

    RANGE, KEYLESS, SPREAD = "key_range", "keyless_load", "_spread"
    ROWS_PER_RANGE, FILES_PER_RANGE = 5_000_000, 8
    # Most intervals of key ranges that a merge reads by; with more, neighbours are read as one.
    MOST_INTERVALS = 100

    def __init__(self, spark: SparkSession, root: str, name: str | None, key: str, width: int | None,
                 schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.key = key
        self.width = self.fixed_width = width
        self.schema = schema
        self.data = f"{self.root}/data"
        self.commits = f"{self.root}/_commits"

    def range_of(self, key_column) -> "F.Column":
        return F.floor(key_column / F.lit(self.width)).cast("bigint")

    # -- commits --------------------------------------------------------------------------------
    def _commit_names(self) -> list[str]:
        fs, hpath = hadoop_path(self.spark, self.commits)
        if not fs.exists(hpath):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.getPath().getName().startswith("c"))

    def last_commit(self) -> tuple[int, str | None, str] | None:
        """(sequence, mark as 'yyyy-MM-dd HH:mm:ss.ffffff' or None, tag) of the newest completed load."""
        names = self._commit_names()
        if not names:
            return None
        seq, mark, width, tag = names[-1][1:].split(".", 3)
        self.width = int(width)
        if mark == "none":
            return int(seq), None, tag
        text = f"{mark[0:4]}-{mark[4:6]}-{mark[6:8]} {mark[8:10]}:{mark[10:12]}:{mark[12:14]}.{mark[14:20]}"
        return int(seq), text, tag

    def _next_seq(self) -> int:
        last = self.last_commit()
        return 1 if last is None else last[0] + 1

    def _commit(self, seq: int, mark, tag: str) -> None:
        if isinstance(mark, str):
            mark = dt.datetime.fromisoformat(mark)
        code = "none" if mark is None else mark.strftime("%Y%m%d%H%M%S%f")
        fs, hpath = hadoop_path(self.spark, f"{self.commits}/c{seq:06d}.{code}.{self.width}.{tag}")
        fs.mkdirs(hpath.getParent())
        fs.createNewFile(hpath)

    def exists(self) -> bool:
        return self.last_commit() is not None

    # -- reads ----------------------------------------------------------------------------------
    def _scan(self) -> DataFrame:
        schema = T.StructType(self.schema.fields + [T.StructField(c, T.LongType()) for c in (self.KEYLESS, self.RANGE)])
        return self.spark.read.schema(schema).parquet(self.data)

    def read(self, columns) -> DataFrame | None:
        """The committed table with ``columns`` (the range column is hidden); None before any load."""
        if not self.exists():
            return None
        return self._scan().select(*columns)

    def read_split(self, columns) -> tuple[DataFrame, DataFrame]:
        """(rows with a key, rows without), each read from its own partitions only."""
        df = self._scan()
        return (df.where(F.col(self.KEYLESS) == 0).select(*columns),
                df.where(F.col(self.KEYLESS) > 0).select(*columns))

    def read_ranges(self, columns, ranges: list) -> DataFrame:
        """The rows with a key in the given key ranges, and in those between them if there are very many.

        Writing all of them back changes nothing in the ranges between.
        """
        inside = F.lit(False)
        for low, high in intervals(ranges, self.MOST_INTERVALS):
            inside = inside | F.col(self.RANGE).between(low, high)
        return self._scan().where((F.col(self.KEYLESS) == 0) & inside).select(*columns)

    def key_span(self) -> list[Column]:
        """Aggregates that tell where the keys of the first load lie."""
        key = F.col(self.key)
        return [F.count(key), F.min(key), F.percentile_approx(key, 0.99), F.max(key)]

    def _fit_width(self, span: Sequence) -> int:
        """Keys per range, from the values of :meth:`key_span`."""
        count, low, most, high = span
        if not count:
            return self.ROWS_PER_RANGE
        ranges = math.ceil(count / self.ROWS_PER_RANGE)
        return max(1, math.ceil((most - low + 1) / ranges), math.ceil((high - low + 1) / (4 * ranges)))

    # -- writes ---------------------------------------------------------------------------------
    def _few_files(self, rows: DataFrame, seq: int) -> DataFrame:
        """Bring the rows of a range together in a few tasks, so that it gets few files however many tasks write.

        Rows with the same key meet in one task. The partition columns and ``SPREAD`` are added.
        """
        keyless = F.col(self.key).isNull()
        whole = F.xxhash64(*[f.name for f in self.schema])
        return rows.withColumns({
            self.KEYLESS: F.when(keyless, F.lit(seq)).otherwise(F.lit(0)).cast("bigint"),
            self.RANGE: F.when(keyless, F.lit(0).cast("bigint")).otherwise(self.range_of(F.col(self.key))),
            self.SPREAD: F.pmod(F.when(keyless, whole).otherwise(F.xxhash64(self.key)), F.lit(self.FILES_PER_RANGE)),
        }).repartition(self.KEYLESS, self.RANGE, self.SPREAD)

    def _put(self, staged: str) -> None:
        """Replace the partitions that staged rows belong to."""
        (self.spark.read.parquet(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.KEYLESS, self.RANGE).parquet(self.data))

    def record(self, mark, tag: str) -> None:
        """Record a load that brought nothing new: the mark stays, the input tag is remembered."""
        self._commit(self._next_seq(), mark, tag)

    def replace(self, rows: DataFrame, ranges: list | None, mark, tag: str, staging: str | None,
                span: Sequence | None = None, reduce: Callable[[DataFrame, list[str]], DataFrame] | None = None) -> None:
        """Write ``rows``: the full contents of the key ranges ``ranges`` plus this load's keyless rows.

        ``reduce`` may drop rows per key when those of a key have met for writing; it is given the columns that they
        are partitioned by, which saves a shuffle of its own.

        ``ranges=None`` writes the whole table (the first load); ``span`` may then hold the values of
        :meth:`key_span` over rows with about the same keys, which saves reading ``rows`` for them.
        """
        seq = self._next_seq()
        if ranges is None and self.fixed_width is None:
            self.width = self._fit_width(rows.agg(*self.key_span()).first() if span is None else span)
        shaped = self._few_files(rows, seq)
        if reduce is not None:
            shaped = reduce(shaped, [self.KEYLESS, self.RANGE, self.SPREAD])
        shaped = shaped.drop(self.SPREAD)
        if ranges is None:
            # Stated, because a session that overwrites dynamically would leave partitions without new rows.
            (shaped.write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy(self.KEYLESS, self.RANGE).parquet(self.data))
        else:
            shaped.write.mode("errorifexists").parquet(staging)
            self._put(staging)
        self._commit(seq, mark, tag)
        self.register(None if ranges is None else [(0, n) for n in ranges] + [(seq, 0)])

    def register(self, written: list[tuple[int, int]] | None = None) -> None:
        """Bind the catalog name to the data folder and make the catalog see the partitions just written,
        or all of them if the name is new or the whole table was written."""
        if not self.name:
            return
        known = self.spark.catalog.tableExists(self.name)
        quoted = ".".join(f"`{p}`" for p in self.name.split("."))
        if not self.spark.catalog.tableExists(self.name):
            database = self.name.split(".", 1)[0] if "." in self.name else None
            if database:
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
            location = self.data.replace("'", "\\'")
            # The schema is stated, since a table without rows has no file to take it from.
            fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted} ({fields}, {self.KEYLESS} bigint, {self.RANGE} bigint) USING parquet "
                           f"PARTITIONED BY ({self.KEYLESS}, {self.RANGE}) LOCATION '{location}'")
        if known and written is not None:
            fs, _ = hadoop_path(self.spark, self.data)
            parts = [f"PARTITION ({self.KEYLESS}={load}, {self.RANGE}={n})" for load, n in written
                     if load == 0 or fs.exists(hadoop_path(self.spark, f"{self.data}/{self.KEYLESS}={load}")[1])]
            if parts:
                self.spark.sql(f"ALTER TABLE {quoted} ADD IF NOT EXISTS {' '.join(parts)}")
        else:
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.sql(f"REFRESH TABLE {quoted}")
