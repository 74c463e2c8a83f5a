"""A warehouse of parquet tables that are replaced atomically, one committed version per run.

Parquet has no row-level update, so every load writes a whole new version of its table into a fresh
folder and readers take the newest *committed* version (one whose ``_SUCCESS`` marker Spark's output
committer wrote at job commit). A failed or interrupted write leaves no marker, so readers keep
seeing the previous version; nothing is overwritten in place.

Versions are named after the run that wrote them, so a run can

- read its base as the newest version written by an *earlier* run (a rerun sees the same base), and
- skip a table it already committed (a restarted run resumes where it stopped).

A run that changes few rows of a large table need not write the table again: :meth:`Warehouse.merge` adds the changed
rows as a part of ``<table>__changes``, and readers put the parts newer than the last whole version in place of the rows
with the same key. Once the parts hold half as many rows as that version, the table is written whole again.

Layout: ``<root>/<layer>/<table>/run=<run stamp>_<attempt>/part-*.parquet``. The folder of a merged part ends in
``_<key>+<n>``: its key column, and by how many rows the table grew.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.operators.relational import latest_per_key
from lakeload.session import shared_dir

_PREFIX = "run="
# Up to this many keys are sent to every executor (some 100 bytes each) rather than shuffling a large table to meet them.
BROADCAST_KEYS = 2_000_000


def run_stamp(run_at: _dt.datetime | str | int) -> str:
    """Sortable text form of a run time (or of a stream's batch number), used in folder names."""
    if isinstance(run_at, int):
        return f"{run_at:021d}"
    if isinstance(run_at, str):
        run_at = _dt.datetime.fromisoformat(run_at)
    return run_at.strftime("%Y%m%dT%H%M%S%f")


def changes_table(table: str) -> str:
    """The append-only log of the rows that runs merged into ``table`` (one part per run)."""
    return f"{table}__changes"


def _stamp(name: str) -> str:
    return name[len(_PREFIX):].split("_", 1)[0]


class Warehouse:
    """Layers (``bronze``, ``silver``) of versioned parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._staged: dict[tuple[str, str], list[str]] = {}
        self._written: dict[tuple[str, str], list[str]] = {}
        # Versions never change once committed, so neither their markers nor their schemas are read again.
        self._committed: set[str] = set()
        self._schemas: dict[str, T.StructType] = {}
        self._rows: dict[str, int] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> Warehouse:
        """A new, empty warehouse in the session's shared folder (``spark.checkpoint.dir``)."""
        tag = f"{name}-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
        return cls(spark, f"{shared_dir(spark)}/warehouse/{tag}")

    # -- file system helpers -------------------------------------------------------------------
    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, jpath):
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        jpath = self._path(path)
        return bool(self._fs(jpath).exists(jpath))

    def _load(self, path: str) -> DataFrame:
        if path not in self._schemas:
            self._schemas[path] = self.spark.read.parquet(path).schema
        return self.spark.read.schema(self._schemas[path]).parquet(path)

    def _save(self, df: DataFrame, path: str) -> DataFrame:
        # Keys and version ids hardly repeat: only a codec that packs their characters makes them smaller.
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        self._schemas[path] = df.schema
        return self._load(path)

    def _count(self, path: str) -> int:
        if path not in self._rows:
            self._rows[path] = self._load(path).count()
        return self._rows[path]

    # -- versions ------------------------------------------------------------------------------
    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def versions(self, layer: str, table: str) -> list[str]:
        """Committed version folder names, oldest run first."""
        jpath = self._path(self.table_dir(layer, table))
        fs = self._fs(jpath)
        if not fs.exists(jpath):
            return []
        names = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX):
                path = f"{self.table_dir(layer, table)}/{name}"
                if path in self._committed or self._exists(f"{path}/_SUCCESS"):
                    self._committed.add(path)
                    names.append(name)
        return sorted(names)

    def _pick(self, layer: str, table: str, before: str | None = None, at: str | None = None) -> str | None:
        chosen = None
        for name in self.versions(layer, table):
            stamp = name[len(_PREFIX):].split("_", 1)[0]
            if before is not None and stamp >= before:
                continue
            if at is not None and stamp != at:
                continue
            chosen = name
        return None if chosen is None else f"{self.table_dir(layer, table)}/{chosen}"

    def _merged(self, layer: str, table: str, before: str | None = None, through: str | None = None) -> tuple[str | None, dict[str, str]]:
        """The newest whole version and, by run stamp, the parts merged into the table since."""
        seen = lambda stamp: (before is None or stamp < before) and (through is None or stamp <= through)
        whole = [name for name in self.versions(layer, table) if seen(_stamp(name))]
        if not whole:
            return None, {}
        log = changes_table(table)
        parts = {
            _stamp(name): f"{self.table_dir(layer, log)}/{name}" for name in self.versions(layer, log)
            if "+" in name and _stamp(name) > _stamp(whole[-1]) and seen(_stamp(name))
        }
        return f"{self.table_dir(layer, table)}/{whole[-1]}", parts

    def _read_merged(self, path: str | None, parts: dict[str, str], keys: DataFrame | None = None) -> DataFrame | None:
        if path is None:
            return None
        base = self._load(path)
        if not parts:
            return base if keys is None else base.join(keys, keys.columns, "left_semi").select(*base.columns)
        key = next(iter(parts.values())).rsplit("/", 1)[1].split("_", 2)[2].rsplit("+", 1)[0]
        frames = [self._load(p).select(*base.columns, F.lit(stamp).alias("__run")) for stamp, p in parts.items()]
        rows = frames[0]
        for frame in frames[1:]:
            rows = rows.unionByName(frame)
        if keys is not None:
            base, rows = (df.join(keys, key, "left_semi").select(*df.columns) for df in (base, rows))
        newest = rows if len(parts) == 1 else latest_per_key(rows, key, ["__run"])
        replaced = rows.select(key)
        if sum(map(self._count, parts.values())) <= BROADCAST_KEYS:
            replaced = F.broadcast(replaced)
        return base.join(replaced, key, "left_anti").select(*base.columns).unionByName(newest.drop("__run"))

    def read_keys(self, layer: str, table: str, keys: DataFrame, before_run=None) -> DataFrame | None:
        """The table's rows whose key is in ``keys`` (its one column, named as the table's key)."""
        return self._read_merged(*self._merged(layer, table, None if before_run is None else run_stamp(before_run)), keys)

    def count(self, layer: str, table: str, before_run=None) -> int:
        """The table's rows (before the run at ``before_run``), from the counts of its files: nothing is merged for it."""
        path, parts = self._merged(layer, table, None if before_run is None else run_stamp(before_run))
        return 0 if path is None else self._count(path) + sum(int(p.rsplit("+", 1)[1]) for p in parts.values())

    def rows_since_whole(self, layer: str, table: str, before_run=None) -> tuple[str | None, int, int]:
        """The run stamp of the newest whole version, its rows, and the rows of the parts merged into it since."""
        path, parts = self._merged(layer, table, None if before_run is None else run_stamp(before_run))
        if path is None:
            return None, 0, 0
        return _stamp(path.rsplit("/", 1)[1]), self._count(path), sum(map(self._count, parts.values()))

    def merge(self, df: DataFrame, layer: str, table: str, run_at, key: str, growth: int) -> None:
        """Put the rows of ``df``, one for each ``key``, in place of the table's rows with the same key, by which the table
        grows by ``growth`` rows. Writes only these rows, or the whole table too once such parts have grown to half its
        size. Merging again in the same run changes nothing."""
        log = changes_table(table)
        if not self.has_run(layer, log, run_at):
            path = f"{self._new_version_path(layer, log, run_at)}_{key}+{growth}"
            self._written.setdefault((layer, log), []).append(path)
            self._save(df, path)
        _, whole, merged = self.rows_since_whole(layer, table)
        if 2 * merged >= whole and merged:
            self.write(self.read(layer, table), layer, table, run_at)

    def committed_stamp(self, layer: str, table: str, before_run=None) -> str | None:
        """The stamp of the newest run that wrote the table or merged rows into it (before ``before_run``)."""
        path, parts = self._merged(layer, table, None if before_run is None else run_stamp(before_run))
        return None if path is None else max([_stamp(path.rsplit("/", 1)[1]), *parts])

    def stamps(self, layer: str, table: str) -> list[str]:
        """Run stamps of the committed versions (or parts), oldest first, each once."""
        return sorted({name[len(_PREFIX):].split("_", 1)[0] for name in self.versions(layer, table)})

    def read_parts_between(self, layer: str, table: str, after: str | None, through: str, stamp_column: str) -> DataFrame | None:
        """Committed parts written by runs after ``after`` (exclusive) and through ``through``,
        each row tagged with its part's run stamp in ``stamp_column``."""
        latest: dict[str, str] = {}
        for name in self.versions(layer, table):
            stamp = name[len(_PREFIX):].split("_", 1)[0]
            if (after is None or stamp > after) and stamp <= through:
                latest[stamp] = name
        frames = [
            self._load(f"{self.table_dir(layer, table)}/{name}").withColumn(stamp_column, F.lit(stamp))
            for stamp, name in sorted(latest.items())
        ]
        if not frames:
            return None
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def exists(self, layer: str, table: str) -> bool:
        """Whether the table has a committed version."""
        return bool(self.versions(layer, table))

    def has_run(self, layer: str, table: str, run_at) -> bool:
        """Whether the run at ``run_at`` already wrote this table or merged rows into it."""
        stamp = run_stamp(run_at)
        return self._pick(layer, table, at=stamp) is not None or stamp in self._merged(layer, table)[1]

    def read(self, layer: str, table: str, before_run=None) -> DataFrame | None:
        """The table as of its newest run, or of the newest run before ``before_run``."""
        return self._read_merged(*self._merged(layer, table, None if before_run is None else run_stamp(before_run)))

    def read_run(self, layer: str, table: str, run_at) -> DataFrame | None:
        """The table as the run at ``run_at`` left it, if that run wrote it or merged rows into it."""
        return self._read_merged(*self._merged(layer, table, through=run_stamp(run_at))) if self.has_run(layer, table, run_at) else None

    def columns(self, layer: str, table: str) -> list[str]:
        """The table's columns, read from its newest version's schema."""
        df = self.read(layer, table)
        return [] if df is None else df.columns

    def _new_version_path(self, layer: str, table: str, run_at) -> str:
        return f"{self.table_dir(layer, table)}/{_PREFIX}{run_stamp(run_at)}_{self._attempt()}"

    @staticmethod
    def _attempt() -> str:
        return f"{int(time.time() * 1000):013d}{uuid.uuid4().hex[:6]}"

    def write(self, df: DataFrame, layer: str, table: str, run_at) -> DataFrame:
        """Write ``df`` as the version of ``layer.table`` for the run at ``run_at`` and return it,
        read back from storage (which also cuts the lineage of what was written)."""
        path = self._new_version_path(layer, table, run_at)
        self._written.setdefault((layer, table), []).append(path)
        return self._save(df, path)

    def drop_superseded(self, layer: str, table: str, keep: int = 2) -> None:
        """Delete the older versions of a replaced table that this warehouse object wrote itself, all
        but the newest ``keep``, so that a stream of many batches does not store a copy per batch.
        Versions of earlier runs stay. Not for append-only tables, whose parts all count."""
        paths = self._written.get((layer, table), [])
        while len(paths) > keep:
            jpath = self._path(paths.pop(0))
            self._fs(jpath).delete(jpath, True)

    def forget_versions(self, layer: str, table: str) -> list[str]:
        """Delete all versions of a replaced table but the newest, so that values it no longer holds are gone from
        storage. Only folders that this warehouse object wrote are deleted; those of earlier runs are returned, for
        whoever runs the warehouse to delete."""
        own = self._written.get((layer, table), [])
        left = []
        for name in self.versions(layer, table)[:-1]:
            path = f"{self.table_dir(layer, table)}/{name}"
            if path in own:
                own.remove(path)
                self._fs(self._path(path)).delete(self._path(path), True)
            else:
                left.append(path)
        return left

    def read_stamp(self, layer: str, table: str, stamp: str) -> DataFrame | None:
        """The part or version with the run stamp ``stamp``."""
        path = self._pick(layer, table, at=stamp)
        return None if path is None else self._load(path)

    def rewrite_part(self, df: DataFrame, layer: str, table: str, stamp: str) -> list[str]:
        """Replace the part ``stamp`` of an append-only table. The old folder is deleted if this warehouse object wrote
        it, else returned."""
        old = self._pick(layer, table, at=stamp)
        merged = old.rsplit("/", 1)[1].split("_", 2)[2:]  # its key and count, if its rows are merged into a table
        path = "_".join([f"{self.table_dir(layer, table)}/{_PREFIX}{stamp}", self._attempt(), *merged])
        self._save(df, path)
        own = self._written.setdefault((layer, table), [])
        own.append(path)
        if old not in own:
            return [old]
        own.remove(old)
        self._fs(self._path(old)).delete(self._path(old), True)
        return []

    def stage(self, df: DataFrame, table: str, run_at) -> DataFrame:
        """Write an intermediate result (such as a run's change batch) once and read it back, so
        later steps see one stable snapshot and do not recompute it from the source. Release it
        with :meth:`unstage` once the run's outputs are committed."""
        path = self._new_version_path("_staging", table, run_at)
        self._staged.setdefault((table, run_stamp(run_at)), []).append(path)
        return self._save(df, path)

    def unstage(self, table: str, run_at) -> None:
        """Delete the intermediate results this warehouse object staged for ``table`` in the run
        at ``run_at``. Only folders it wrote itself are removed; nothing read later refers to them
        once the outputs built from them are written."""
        for path in self._staged.pop((table, run_stamp(run_at)), []):
            jpath = self._path(path)
            self._fs(jpath).delete(jpath, True)

    def append(self, df: DataFrame, layer: str, table: str, part) -> None:
        """Add ``df`` as the part written by ``part`` (a run time or batch number) of an append-only
        table. A part already committed is not written again, so replaying a part is a no-op."""
        if not self.has_run(layer, table, part):
            self.write(df, layer, table, part)

    def read_parts(self, layer: str, table: str, schema=None, through: str | None = None) -> DataFrame | None:
        """All committed parts of an append-only table, one per part (the newest attempt); with
        ``through`` (a run stamp) only the parts written by that run and earlier ones."""
        latest: dict[str, str] = {}
        for name in self.versions(layer, table):
            stamp = name[len(_PREFIX):].split("_", 1)[0]
            if through is None or stamp <= through:
                latest[stamp] = name
        paths = [f"{self.table_dir(layer, table)}/{n}" for n in sorted(latest.values())]
        if not paths:
            return None if schema is None else self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)

    def register_views(self, layers=("bronze", "silver")) -> list[str]:
        """Expose the newest version of every table as a temporary view ``<layer>_<table>``.

        A history kept as ``<name>__open`` and ``<name>__closed`` is exposed as one view
        ``<layer>_<name>`` holding every version (see :mod:`lakeload.plans.silver`)."""
        names = []
        for layer in layers:
            jpath = self._path(f"{self.root}/{layer}")
            fs = self._fs(jpath)
            if not fs.exists(jpath):
                continue
            for status in fs.listStatus(jpath):
                table = status.getPath().getName()
                if table.endswith("__closed") or table.endswith("__changes"):
                    continue
                if table.endswith("__open"):
                    base = table[: -len("__open")]
                    stamp = self.committed_stamp(layer, table)
                    opened = self.read(layer, table)
                    if opened is None:
                        continue
                    closed = self.read_parts(layer, f"{base}__closed", schema=opened.schema, through=stamp)
                    df, name = closed.unionByName(opened), f"{layer}_{base}"
                else:
                    df, name = self.read(layer, table), f"{layer}_{table}"
                if df is not None:
                    df.createOrReplaceTempView(name)
                    names.append(name)
        return sorted(names)
