"""Atomic table replacement by immutable snapshots.

A table at location ``L`` is a set of snapshot folders ``L/snapshot=v<stamp>-<id>``.
Spark writes a new snapshot in full; once its job has committed, the schema
file and then a ``_COMMITTED`` marker are added, and readers take the newest
snapshot that carries the marker.
So a replacement is atomic on any Hadoop file system: the old rows stay
readable until the new ones are complete, a failed or stopped write is never
visible, and nothing is renamed or removed. The table's schema travels in
``_schema.json`` inside each snapshot, so an empty table still reads with
its columns.

A snapshot may hold a range of days only and says so in its name. Each day then
belongs to the newest snapshot that covers it. The folder names make ``snapshot`` a partition
column, so a table of any number of snapshots is read in one scan of the folders that count.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMA_FILE = "_schema.json"
PARTITIONS_FILE = "_partitions.json"
NOTE_FILE = "_note.txt"
MARKER = "_COMMITTED"
PREFIX = "snapshot="

_before_commit: ContextVar[Callable[[], None] | None] = ContextVar("before_commit", default=None)


class TableNotFound(FileNotFoundError):
    pass


@contextlib.contextmanager
def checked_by(check: Callable[[], None]) -> Iterator[None]:
    """Call ``check`` before each snapshot of this thread becomes visible; if it raises, none does."""
    token = _before_commit.set(check)
    try:
        yield
    finally:
        _before_commit.reset(token)


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop(spark, path)
    return bool(fs.exists(p))


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _hadoop(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _hadoop(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def create_new(spark: SparkSession, path: str) -> bool:
    """Create an empty file unless it exists; of several callers at once, one succeeds."""
    fs, p = _hadoop(spark, path)
    if fs.getScheme() == "file":
        # Hadoop's local file system looks first and writes later.
        return bool(spark.sparkContext._jvm.java.io.File(p.toUri().getPath()).createNewFile())
    try:
        fs.create(p, False).close()
    except Py4JJavaError:
        if not fs.exists(p):
            raise
        return False
    return True


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in this run (a failed snapshot)."""
    fs, p = _hadoop(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def snapshots(spark: SparkSession, location: str) -> list[str]:
    """Committed snapshot folders of a table, oldest first."""
    if not _exists(spark, location):
        return []
    fs, p = _hadoop(spark, location)
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX) and fs.exists(status.getPath().suffix("/" + MARKER)):
            names.append(name)
    return [f"{location.rstrip('/')}/{n}" for n in sorted(names)]


def current_snapshot(spark: SparkSession, location: str) -> str | None:
    snaps = snapshots(spark, location)
    return snaps[-1] if snaps else None


def table_exists(spark: SparkSession, location: str) -> bool:
    return current_snapshot(spark, location) is not None


def _new_snapshot_path(location: str, days: tuple[dt.date, dt.date] | None = None) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    held = "".join(f".{day.isoformat()}" for day in days or ())
    return f"{location.rstrip('/')}/{PREFIX}v{stamp}-{uuid.uuid4().hex[:8]}{held}"


def commit(spark: SparkSession, target: str) -> None:
    """Add the marker that makes a snapshot visible."""
    check = _before_commit.get()
    if check:
        check()
    _write_text(spark, f"{target}/{MARKER}", "")


def publish(
    df: DataFrame,
    location: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    replaces: tuple[dt.date, dt.date] | None = None,
    note: str | None = None,
) -> str:
    """Write ``df`` as the table's new current snapshot; returns its folder.

    With ``replaces``, a first and last value of the (date) partition column, only
    that range changes. Writers of different ranges don't disturb each other; where ranges
    overlap, the one that began last wins. ``note`` is kept with the snapshot (see :func:`read_note`).

    The write must complete and the marker must be written before readers
    switch to it; on failure the partial folder is removed and the
    previous snapshot stays current.
    """
    spark = df.sparkSession
    target = _new_snapshot_path(location, replaces)
    partition_by = list(partition_by or [])
    data_cols = [f for f in df.schema.fields if f.name not in partition_by]
    part_cols = [df.schema[c] for c in partition_by]
    schema = T.StructType(data_cols + part_cols)
    try:
        writer = df.write.mode("errorifexists").format(fmt)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
        _write_text(spark, f"{target}/{SCHEMA_FILE}", schema.json())
        _write_text(spark, f"{target}/{PARTITIONS_FILE}", json.dumps(partition_by))
        if note is not None:
            _write_text(spark, f"{target}/{NOTE_FILE}", note)
        commit(spark, target)
    except BaseException:
        _remove_own(spark, target)
        raise
    return target


def _days_of(snapshot: str) -> list[str]:
    """First and last day that a snapshot holds; none if it is the whole table."""
    return snapshot.rsplit("/", 1)[1].split(".")[1:]


def _counting(spark: SparkSession, location: str) -> list[str]:
    """The snapshots that the table consists of, newest first: down to the newest whole
    one, without those whose days have all been replaced since."""
    found: list[str] = []
    for snapshot in reversed(snapshots(spark, location)):
        days = _days_of(snapshot)
        if not days:
            return [*found, snapshot]
        if not any(first <= days[0] and days[1] <= last for first, last in map(_days_of, found)):
            found.append(snapshot)
    return found


def read_note(spark: SparkSession, location: str) -> str:
    """The note that the newest snapshot was published with."""
    return _read_text(spark, f"{current_snapshot(spark, location)}/{NOTE_FILE}")


def partition_columns(spark: SparkSession, location: str) -> list[str]:
    """Partition columns of the table's current snapshot."""
    snap = current_snapshot(spark, location)
    if snap is None:
        raise TableNotFound(location)
    return json.loads(_read_text(spark, f"{snap}/{PARTITIONS_FILE}"))


def read_current(spark: SparkSession, location: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """The table's committed rows (raises TableNotFound if there is no snapshot)."""
    parts = _counting(spark, location)
    if not parts:
        raise TableNotFound(location)
    schema = T.StructType.fromJson(json.loads(_read_text(spark, f"{parts[0]}/{SCHEMA_FILE}")))
    reader = spark.read.format(fmt).schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if not _days_of(parts[0]):
        return reader.load(parts[0]).select(*schema.names)
    (day,) = json.loads(_read_text(spark, f"{parts[0]}/{PARTITIONS_FILE}"))
    owner = F
    for part in parts:
        held = [F.lit(dt.date.fromisoformat(d)) for d in _days_of(part)]
        name = F.lit(part.rsplit(PREFIX, 1)[1])
        owner = owner.when(F.col(day).between(*held), name) if held else owner.otherwise(name)
    rows = reader.option("basePath", location).load(parts)
    return rows.filter(F.col(PREFIX.rstrip("=")) == owner).select(*schema.names)
