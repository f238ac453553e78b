"""Versioned Parquet tables whose layers switch as a whole and outlive the session.

New rows go to a fresh version folder. A layer's pointer, one small file, then
names the folders of all its tables at once, so a stop at any point leaves every
table of the layer at the same load, and a later session finds the tables again.
A table that only grows keeps its folders and gets one more. Rows are counted
while they are written, so no second scan is needed for load figures.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and Spark runs in local mode, a private temporary
    folder is used and registered; on a cluster an unset folder is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        conf = tempfile.mkdtemp(prefix="goldvein-checkpoints-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def workspace_root(spark: SparkSession, *parts: str) -> str:
    """A folder for stored tables under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "goldvein-warehouse", *parts)


def lasting_root(spark: SparkSession, *parts: str) -> str:
    """A folder for published tables in the catalog's warehouse folder, which later sessions can read."""
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "goldvein", *parts)


def with_version(location: str | None, new: str) -> str:
    """One location for the version folders of ``location`` and the folder ``new`` beside them."""
    if location is None:
        return new
    base, old = os.path.split(location)
    return os.path.join(base, "{" + old.strip("{}") + "," + os.path.basename(new) + "}")


@dataclass
class LoadRecord:
    """What one table step did: rows written and rejected, timing and error."""

    layer: str
    table_name: str
    rows_loaded: int | None
    rows_rejected: int
    started_at: dt.datetime
    seconds: float
    error: str | None
    path: str | None = None
    added: bool = False
    layer_seconds: float | None = None


@dataclass
class TableStore:
    """Layered tables under ``root``; opening the same root again finds them as last published.

    With ``register`` the layers are catalog schemas and every table is an
    external Parquet table. The catalog follows the layers' pointers: should a
    stop come between the two, the next store on this root brings it in line.
    """

    spark: SparkSession
    root: str
    register: bool = True
    schema_names: dict[str, str] = field(default_factory=lambda: {l: l for l in LAYERS})
    _current: dict[tuple[str, str], str] = field(default_factory=dict)
    records: list[LoadRecord] = field(default_factory=list)
    pointers: dict[str, dict] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for layer in LAYERS:
            self.pointers[layer] = self._read_pointer(layer)
            for name, table in self.pointers[layer]["tables"].items():
                self._current[(layer, name)] = table["location"]

    # ------------------------------------------------------------ pointers

    def _hadoop(self, path: str):
        at = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return at.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), at

    def _pointer_numbers(self, layer: str) -> list[int]:
        fs, folder = self._hadoop(os.path.join(self.root, "pointers", layer))
        if not fs.exists(folder):
            return []
        names = [f.getPath().getName() for f in fs.listStatus(folder)]
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def _read_pointer(self, layer: str) -> dict:
        """What the layer's newest pointer says: each table's location and rows, and notes of the load."""
        numbers = self._pointer_numbers(layer)
        if not numbers:
            return {"tables": {}, "notes": {}}
        fs, at = self._hadoop(os.path.join(self.root, "pointers", layer, f"{numbers[-1]:09d}.json"))
        stream = fs.open(at)
        try:
            return json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def _write_pointer(self, layer: str, pointer: dict) -> None:
        """Switch the layer: the pointer is written aside and takes effect when it gets its number."""
        folder = os.path.join(self.root, "pointers", layer)
        fs, aside = self._hadoop(os.path.join(folder, f".{uuid.uuid4().hex}"))
        stream = fs.create(aside, False)
        stream.write(bytearray(json.dumps(pointer).encode()))
        stream.close()
        number = (self._pointer_numbers(layer) or [0])[-1] + 1
        _, at = self._hadoop(os.path.join(folder, f"{number:09d}.json"))
        if not fs.rename(aside, at):
            raise RuntimeError(f"another load switched {layer} at the same time")
        self.pointers[layer] = pointer

    def rows(self, layer: str, name: str) -> int:
        """The table's rows, as counted when it was written."""
        return self.pointers[layer]["tables"][name]["rows"]

    def attach(self) -> None:
        """Name all published tables in this session's catalog."""
        self.create_schemas()
        for (layer, name), location in list(self._current.items()):
            self._point(layer, name, location)

    # ------------------------------------------------------------ catalog

    def create_schemas(self) -> None:
        if not self.register:
            return
        for layer in LAYERS:
            db = self.schema_names[layer]
            loc = os.path.join(self.root, layer)
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{db}` LOCATION '{loc}'")

    def schema_of(self, layer: str) -> str:
        return self.schema_names.get(layer, layer)

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.schema_of(layer)}`.`{name}`"

    def _point(self, layer: str, name: str, path: str) -> None:
        self._current[(layer, name)] = path
        if not self.register:
            return
        q = self.qualified(layer, name)
        if not self.spark.catalog.databaseExists(self.schema_of(layer)):
            loc = os.path.join(self.root, layer)
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{self.schema_of(layer)}` LOCATION '{loc}'")
        if self.spark.catalog.tableExists(f"{self.schema_of(layer)}.{name}"):
            self.spark.sql(f"ALTER TABLE {q} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {q}")
        else:
            self.spark.sql(f"CREATE TABLE {q} USING parquet LOCATION '{path}'")

    # ------------------------------------------------------------ read/write

    def location(self, layer: str, name: str) -> str | None:
        return self._current.get((layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        path = self.location(layer, name)
        if path is None:
            if self.register:
                return self.spark.table(f"{self.schema_of(layer)}.{name}")
            raise KeyError(f"{layer}.{name} has not been written")
        return self.spark.read.parquet(path)

    def new_version_path(self, layer: str, name: str) -> str:
        stamp = dt.datetime.now().strftime("%Y%m%dT%H%M%S")
        return os.path.join(self.root, layer, name, f"v{stamp}-{uuid.uuid4().hex[:8]}")

    def write(self, layer: str, name: str, df: DataFrame, *, rejected: Column | None = None,
              drop: Sequence[str] = (), publish: bool = True, add: bool = False) -> LoadRecord:
        """Write ``df`` as the next version of ``layer.name``; count rows while writing.

        ``rejected`` is a 0/1 column whose sum is reported as rejected rows; it
        is evaluated in the same pass and not stored, nor are the ``drop``
        columns it may read. With ``add`` the rows join those that the table has. With ``publish=False``
        the version is written but the table still points at the old one, so a
        group of tables can be switched together with :meth:`publish`.
        Errors are recorded and raised; the previous version stays current.
        """
        started = dt.datetime.now()
        t0 = time.perf_counter()
        path = self.new_version_path(layer, name)
        obs = Observation(f"{layer}.{name}.{uuid.uuid4().hex[:6]}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        out = df
        if rejected is not None:
            out = out.withColumn("_rejected", rejected)
            metrics.append(F.sum("_rejected").alias("rejected"))
        observed = out.observe(obs, *metrics)
        if rejected is not None:
            observed = observed.drop("_rejected")
        if drop:
            observed = observed.drop(*drop)
        try:
            observed.write.mode("errorifexists").parquet(path, compression="zstd")
            m = obs.get
            rec = LoadRecord(layer, name, int(m.get("rows") or 0), int(m.get("rejected") or 0),
                             started, time.perf_counter() - t0, None, path, add)
        except Exception as exc:
            rec = LoadRecord(layer, name, None, 0, started, time.perf_counter() - t0,
                             f"{type(exc).__name__}: {exc}", None)
            self.records.append(rec)
            raise
        self.records.append(rec)
        if publish:
            self.publish([rec])
        return rec

    def append(self, path: str, rows: DataFrame) -> None:
        """Add a few rows to the table at ``path`` as one more file.

        Spark jobs that write into one folder remove each other's unfinished files. So the file
        is written to a folder of its own and moved in, and runs can add rows at the same time.
        """
        fs, aside = self._hadoop(f"{path}-{uuid.uuid4().hex}")
        rows.coalesce(1).write.parquet(aside.toString())
        fs.mkdirs(self._hadoop(path)[1])
        for name in [f.getPath().getName() for f in fs.listStatus(aside)]:
            if name.startswith("part-") and not fs.rename(self._hadoop(f"{aside.toString()}/{name}")[1], self._hadoop(f"{path}/{name}")[1]):
                raise RuntimeError(f"could not add {name} to {path}")
        fs.delete(aside, True)

    def publish(self, recs: list[LoadRecord], notes: dict | None = None) -> None:
        """Switch to the versions that the records wrote: all tables of a layer at once.

        ``notes`` go into the layer's pointer with them; without any, the earlier ones stay.
        """
        for layer in dict.fromkeys(r.layer for r in recs):
            own = [r for r in recs if r.layer == layer]
            if layer in self.pointers:
                tables = dict(self.pointers[layer]["tables"])
                for r in own:
                    before = tables.get(r.table_name) if r.added else None
                    tables[r.table_name] = {"location": with_version(before and before["location"], r.path),
                                            "rows": r.rows_loaded + (before["rows"] if before else 0)}
                self._write_pointer(layer, {"tables": tables, "notes": self.pointers[layer]["notes"] if notes is None else notes})
            for r in own:
                self._point(layer, r.table_name, tables[r.table_name]["location"] if layer in self.pointers else r.path)
