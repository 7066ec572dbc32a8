"""Stored warehouse tables with atomic replacement.

Each table lives in its own folder under ``<root>/<layer>/<name>``.  A
write goes to a fresh data folder first; only when Spark has committed the
whole job is a small commit record added under ``_commits``, and readers
always follow the newest commit.  A reader therefore sees a table's previous
or complete new contents, never a partial write, and a failed or
interrupted write leaves the previous version in place.  Commit records
also carry the row count and a fingerprint of the inputs, which lets an
interrupted refresh find the tables it still has to build.  Tables that must
match each other are staged one by one and then published by one record of
the whole warehouse.

Tables are compressed with Zstandard: a full refresh writes every row at least
three times, once per layer, so smaller files save more than they cost.

File-system calls go through Hadoop's FileSystem API, so the root may be a
local folder in tests or a shared file system on a cluster.  Old versions
are kept; removing them is a retention decision left to the operator.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
DATA = "_data"
STAGED = "_staged"
#: Compression of the stored tables.
CODEC = "zstd"


class CommitConflict(RuntimeError):
    """Another writer committed the same version first."""


@dataclass(frozen=True)
class Commit:
    """One committed version of a table."""

    version: int
    parts: tuple[str, ...]
    rows: int
    fingerprint: str | None
    written_at: str
    #: The stream that feeds the table, and its last batch whose rows this version holds.
    stream: str | None = None
    batch: int = -1

    @staticmethod
    def from_record(record: dict) -> Commit:
        return Commit(**{**record, "parts": tuple(record["parts"])})


@dataclass(frozen=True)
class WriteResult:
    """Outcome of one table write: its commit and the elapsed seconds."""

    layer: str
    name: str
    commit: Commit
    seconds: float
    skipped: bool = False
    metrics: dict | None = None


def _appended(previous: Commit | None, part: str, rows: int) -> tuple[tuple[str, ...], int]:
    """Parts and row count after adding one part to the previous commit."""
    if previous is None:
        return (part,), rows
    return previous.parts + (part,), previous.rows + rows


class Warehouse:
    """Layers of stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._io = jvm.org.apache.commons.io.IOUtils
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        # Commits this object has read or written; a new commit always looks
        # at the file system to pick its version number.
        self._known: dict[tuple[str, str], Commit] = {}
        # The newest record of tables published together, so that this object reads matching ones.
        self._together: dict[str, dict] | None = None

    # Paths and file-system helpers.

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _list_names(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _write_new_file(self, path: str, text: str) -> None:
        """Create ``path`` atomically: write a hidden temporary file, then rename it."""
        target = self._Path(path)
        tmp = self._Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, target):
            self._fs.delete(tmp, False)
            if not self._fs.exists(target):
                raise OSError(f"could not write {path}")
            raise CommitConflict(f"{path} already exists; another writer got there first")

    def make_layers(self, layers) -> None:
        """Create the layer folders (safe to rerun)."""
        for layer in layers:
            self._fs.mkdirs(self._Path(f"{self.root}/{layer}"))

    # Commits.

    def current(self, layer: str, name: str, refresh: bool = False) -> Commit | None:
        """The newest committed version of a table, or None.

        The answer is remembered by this object; ``refresh`` asks the file
        system again (use a new object, or ``refresh``, to see other writers).
        """
        key = (layer, name)
        if not refresh and key in self._known:
            return self._known[key]
        if refresh or self._together is None:
            self._together = self._newest_record(f"{self.root}/{COMMITS}")[1]
        _, own = self._newest_record(f"{self.table_dir(layer, name)}/{COMMITS}")
        found = [Commit.from_record(r) for r in (own, self._together.get(f"{layer}/{name}")) if r]
        if not found:
            return None
        self._known[key] = max(found, key=lambda c: c.version)
        return self._known[key]

    def _newest_record(self, folder: str) -> tuple[int, dict]:
        """Number and contents of the newest record in a folder; 0 and {} where there is none."""
        names = [n for n in self._list_names(folder) if n.endswith(".json") and not n.startswith(".")]
        return (int(max(names).split(".")[0]), json.loads(self._read_text(f"{folder}/{max(names)}"))) if names else (0, {})

    def exists(self, layer: str, name: str) -> bool:
        return self.current(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        """The current contents of a table."""
        commit = self.current(layer, name)
        if commit is None:
            raise FileNotFoundError(f"table {layer}.{name} has no committed version")
        return self.read_version(layer, name, commit)

    def read_version(self, layer: str, name: str, commit: Commit) -> DataFrame:
        """The contents that a commit, published or staged, names."""
        base = self.table_dir(layer, name)
        return self.spark.read.parquet(*[f"{base}/{DATA}/{p}" for p in commit.parts])

    def _write_part(self, layer: str, name: str, df: DataFrame,
                    partition_by: list[str] | None = None,
                    metrics: list | None = None) -> tuple[str, int, dict]:
        """Write one data folder; returns its name, row count and any extra observed metrics."""
        part = f"{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("_rows"), *(metrics or []))
        writer = counted.write.mode("errorifexists").option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.table_dir(layer, name)}/{DATA}/{part}")
        observed = dict(obs.get)
        return part, int(observed.pop("_rows")), observed

    def _commit(self, layer: str, name: str, contents, fingerprint: str | None,
                consumed: tuple[str | None, int] | None = None) -> Commit:
        """Add a commit record with the next free version number.

        ``contents(previous)`` gives the new (parts, rows) from the previous
        commit (None for a new table).  Two writers racing for one version
        both succeed: the loser recomputes its contents from the winner's
        commit and takes the following number, so no append is lost.
        ``consumed`` is the stream and batch whose rows are now included; by
        default the previous record of it stays.
        """
        self._fs.mkdirs(self._Path(f"{self.table_dir(layer, name)}/{COMMITS}"))
        while True:
            previous = self.current(layer, name, refresh=True)
            parts, rows = contents(previous)
            version = (previous.version if previous else 0) + 1
            stream, batch = consumed or ((previous.stream, previous.batch) if previous else (None, -1))
            commit = Commit(version, tuple(parts), rows, fingerprint,
                            datetime.now(timezone.utc).isoformat(timespec="seconds"), stream, batch)
            try:
                self._write_new_file(
                    f"{self.table_dir(layer, name)}/{COMMITS}/{version:012d}.json", json.dumps(asdict(commit)))
                self._known[(layer, name)] = commit
                return commit
            except CommitConflict:
                continue

    def replace(self, layer: str, name: str, df: DataFrame, fingerprint: str | None = None,
                partition_by: list[str] | None = None, metrics: list | None = None) -> WriteResult:
        """Replace a table's contents atomically with ``df``.

        ``partition_by`` lays the data out in one folder per value (readers
        filtering on those columns skip the rest); ``metrics`` are extra
        aggregate expressions computed during the write and returned in
        :attr:`WriteResult.metrics`.
        """
        start = time.perf_counter()
        part, rows, observed = self._write_part(layer, name, df, partition_by, metrics)
        commit = self._commit(layer, name, lambda previous: ((part,), rows), fingerprint, (None, -1))
        return WriteResult(layer, name, commit, time.perf_counter() - start, metrics=observed)

    def stage(self, layer: str, name: str, df: DataFrame, fingerprint: str) -> Commit:
        """Write what :meth:`publish` can make a table's contents; its readers see no change yet."""
        part, rows, _ = self._write_part(layer, name, df)
        staged = Commit(0, (part,), rows, fingerprint, datetime.now(timezone.utc).isoformat(timespec="seconds"))
        folder = f"{self.table_dir(layer, name)}/{STAGED}"
        self._fs.mkdirs(self._Path(folder))
        self._write_new_file(f"{folder}/{fingerprint}-{part}.json", json.dumps(asdict(staged)))
        return staged

    def staged(self, layer: str, name: str, fingerprint: str) -> Commit | None:
        """The latest contents staged from these inputs, so that nothing has to build them twice."""
        folder = f"{self.table_dir(layer, name)}/{STAGED}"
        names = [n for n in self._list_names(folder) if n.startswith(f"{fingerprint}-")]
        return Commit.from_record(json.loads(self._read_text(f"{folder}/{max(names)}"))) if names else None

    def publish(self, contents: dict[tuple[str, str], Commit]) -> None:
        """Make these the contents of their tables by one record: readers see all of them or none.

        Keys are layer and table name.  Tables whose contents stay may be
        among them; this keeps others from replacing only a part of the set.
        """
        folder = f"{self.root}/{COMMITS}"
        self._fs.mkdirs(self._Path(folder))
        while True:
            number, together = self._newest_record(folder)
            for (layer, name), commit in contents.items():
                previous = self.current(layer, name, refresh=True)
                if previous is None or previous.parts != commit.parts:
                    previous = replace(commit, version=(previous.version if previous else 0) + 1)
                together[f"{layer}/{name}"] = asdict(previous)
            try:
                self._write_new_file(f"{folder}/{number + 1:012d}.json", json.dumps(together))
            except CommitConflict:
                continue
            self._together = together
            self._known.update({key: Commit.from_record(together["/".join(key)]) for key in contents})
            return

    def append(self, layer: str, name: str, df: DataFrame,
               fingerprint: str | None = None) -> WriteResult:
        """Add ``df``'s rows to a table atomically (a new part joins the current ones)."""
        start = time.perf_counter()
        part, rows, _ = self._write_part(layer, name, df)
        commit = self._commit(layer, name, lambda previous: _appended(previous, part, rows),
                              fingerprint)
        return WriteResult(layer, name, commit, time.perf_counter() - start)

    def compact(self, layer: str, name: str, files: int | None = None,
                transform=None) -> WriteResult:
        """Rewrite a table's current contents as one new version (an atomic replace).

        Appends and stream batches each add a data folder; compacting folds
        them into one so readers list fewer files.  ``files`` caps the
        number of files written (a shuffle-free coalesce); ``transform``
        may reduce the rows on the way (keep the winner per key, say).  The
        record of consumed stream batches is kept, so a replayed batch is
        still skipped.  Fails, leaving the table as it was, if another
        writer commits first.
        """
        current = self.current(layer, name, refresh=True)
        df = self.read(layer, name)
        if transform is not None:
            df = transform(df)
        if files:
            df = df.coalesce(files)
        start = time.perf_counter()
        part, rows, _ = self._write_part(layer, name, df)

        def contents(previous):
            if previous is None or previous.version != current.version:
                raise CommitConflict(f"{layer}.{name} changed while it was compacted")
            return (part,), rows

        commit = self._commit(layer, name, contents, current.fingerprint)
        return WriteResult(layer, name, commit, time.perf_counter() - start)

    def append_batch(self, layer: str, name: str, df: DataFrame, batch_id: int,
                     stream: str = "stream") -> bool:
        """Append one stream micro-batch exactly once.

        A batch replayed after a restart carries the same id and is skipped
        when its rows were already committed; an attempt that failed before
        its commit left only an unreferenced folder, so it is simply redone.
        The first batch of another ``stream`` replaces what the table held.
        """
        current = self.current(layer, name, refresh=True)
        resumed = current is not None and current.stream == stream
        if resumed and batch_id <= current.batch:
            return False
        part, rows, _ = self._write_part(layer, name, df)
        self._commit(layer, name, lambda previous: _appended(previous if resumed else None, part, rows),
                     None, (stream, batch_id))
        return True

    def merge_batch(self, layer: str, name: str, df: DataFrame, combine: Callable[[DataFrame], DataFrame],
                    batch_id: int, stream: str = "stream") -> bool:
        """Replace a table by what ``combine`` makes of its rows and one stream micro-batch, exactly once.

        Replayed batches and other streams are treated as in :meth:`append_batch`.
        """
        current = self.current(layer, name, refresh=True)
        resumed = current is not None and current.stream == stream
        if resumed and batch_id <= current.batch:
            return False
        rows = self.read_version(layer, name, current).unionByName(df) if resumed else df
        part, written, _ = self._write_part(layer, name, combine(rows))
        self._commit(layer, name, lambda previous: ((part,), written), None, (stream, batch_id))
        return True

    def stream_folder(self, table: str, source: str) -> str:
        """The folder for the progress of a stream that reads the files of ``source`` (a path or pattern).

        It stays the same while files are only added.  Once a file that was
        there at an earlier start has changed or gone, the source counts as
        replaced: the folder is a new one, so the stream reads everything again.
        """
        base = f"{self.root}/_streams/{table}"
        starts = sorted(n for n in self._list_names(f"{base}/starts") if n.endswith(".json") and not n.startswith("."))
        seen = json.loads(self._read_text(f"{base}/starts/{starts[-1]}")) if starts else {"folder": 0, "files": {}}
        files = self.source_files(source)
        replaced = any(files.get(path) != state for path, state in seen["files"].items())
        folder = seen["folder"] + replaced
        if files != seen["files"]:
            self._fs.mkdirs(self._Path(f"{base}/starts"))
            self._write_new_file(f"{base}/starts/{len(starts):012d}.json", json.dumps({"folder": folder, "files": files}))
        return f"{base}/{folder}"

    def define_tables(self, layer: str, schemas: dict, reset: bool = False) -> list[str]:
        """Create a layer and an empty typed version of each of its tables.

        Tables that already have contents keep them unless ``reset`` is set,
        in which case they are atomically replaced by an empty version; the
        call is safe to rerun.  Returns the names of the tables (re)created.
        """
        self.make_layers([layer])
        created = []
        for name, schema in schemas.items():
            if reset or not self.exists(layer, name):
                self.replace(layer, name, self.spark.createDataFrame([], schema))
                created.append(name)
        return created

    def scan_table(self, layer: str, name: str, cols: list[str] | None = None) -> DataFrame:
        """A stored table, or the listed columns of it."""
        df = self.read(layer, name)
        return df.select(*cols) if cols else df

    def publish_view(self, layer: str, name: str, view: str | None = None) -> str:
        """Register a stored table's current version as a temporary view; returns the view name.

        Views are replaced on each call, so a view always shows the version
        that was current when it was published.
        """
        view = view or f"{layer}_{name}"
        self.read(layer, name).createOrReplaceTempView(view)
        return view

    def record_error(self, layer: str, name: str, error: BaseException) -> str:
        """Keep a record of a failed load under ``_errors`` and return its path."""
        self._fs.mkdirs(self._Path(f"{self.root}/_errors"))
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        path = f"{self.root}/_errors/{stamp}-{layer}-{name}-{uuid.uuid4().hex[:8]}.json"
        self._write_new_file(path, json.dumps({
            "layer": layer, "table": name, "error": type(error).__name__,
            "message": str(error), "at": stamp}))
        return path

    def record_load(self, layer: str, record: dict) -> None:
        """Keep a record of one load of a layer under ``_loads``."""
        self._fs.mkdirs(self._Path(f"{self.root}/_loads"))
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
        self._write_new_file(f"{self.root}/_loads/{stamp}-{layer}-{uuid.uuid4().hex[:8]}.json",
                             json.dumps({"layer": layer, "finished_at": stamp, **record}))

    def load_records(self, schema) -> DataFrame:
        """The records kept by :meth:`record_load`."""
        return self.spark.read.schema(schema).json(f"{self.root}/_loads")

    def source_files(self, source: str) -> dict[str, str]:
        """Size and modification time of each file below a path or path pattern."""
        pattern = self._Path(source)
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = {}
        for match in fs.globStatus(pattern) or []:
            files = fs.listFiles(match.getPath(), True)
            while files.hasNext():
                s = files.next()
                if not s.getPath().getName().startswith(("_", ".")):
                    found[s.getPath().toString()] = f"{s.getLen()}:{s.getModificationTime()}"
        return found

    def source_signature(self, path: str) -> str:
        """Names, sizes and modification times of the files under ``path``."""
        return ",".join(f"{name}:{state}" for name, state in sorted(self.source_files(path).items())) or "missing"
