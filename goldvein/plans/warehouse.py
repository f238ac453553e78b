"""The layered warehouse: load feeds to bronze, clean to silver, publish gold.

``Warehouse`` runs the three layer loads over a :class:`TableStore`. All tables of
a layer are written first and then switched together, so the fact's keys always
refer to dimension rows of the same build. A refresh reloads everything; an update
takes in one night's delivery and works out anew only what that delivery affects.
Each table step adds a :class:`LoadRecord` (rows loaded and rejected, start, duration,
error) to a load-audit table that all runs on the same root share.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import time
import uuid
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass, field
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldvein import functions as G
from goldvein.plans import gold, reports, silver
from goldvein.plans.catalog import described
from goldvein.plans.gold import star_sql
from goldvein.sources.feeds import CORRUPT, csv_ingest, feed_path, read_feed, read_feed_until, rejected_flag, spread_to_cluster
from goldvein.sources.schemas import FEEDS, GOLD_OBJECTS, SILVER_OF_FEED
from goldvein.sources.store import LAYERS, LoadRecord, TableStore, lasting_root

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("error", T.StringType()),
    T.StructField("run", T.IntegerType()),
    T.StructField("layer_seconds", T.DoubleType()),
])

COUNT_SCHEMA = "table_name string, rows_loaded bigint"

#: What each clean and each gold table is built from.
BUILT_FROM = {
    **{clean: (feed,) for feed, clean in SILVER_OF_FEED.items()},
    "dim_customers": ("silver_customers", "silver_demographics", "silver_locations"),
    "dim_products": ("silver_products", "silver_categories"),
    "fact_sales": ("silver_sales", "dim_customers", "dim_products"),
    "report_customers": ("fact_sales", "dim_customers"),
    "report_products": ("fact_sales", "dim_products"),
}
#: Gold tables in the order of their loads; those of one group are written side by side.
GOLD_GROUPS = (("dim_customers", "dim_products"), ("fact_sales",), ("report_customers", "report_products"))


def _recorded(load: Callable) -> Callable:
    """Let a layer's load add its audit rows, failed ones too, with how long the whole layer took."""

    @wraps(load)
    def run(self, *args, **kwargs):
        first, t0 = len(self.store.records), time.perf_counter()
        try:
            return load(self, *args, **kwargs)
        finally:
            recs = self.store.records[first:]
            for r in recs:
                r.layer_seconds = time.perf_counter() - t0
            self.append_audit(recs)

    return run


@dataclass
class Warehouse:
    """One warehouse: feeds in ``source_dir``, tables under ``root``, where later sessions find them.

    ``fmt`` is the feed format (``parquet`` tables or ``csv`` folders).
    ``as_of`` is the reporting date for birth-date checks, ages and recency.
    With ``register`` the tables are also published in the session catalog
    under the schemas ``bronze``, ``silver`` and ``gold``. ``parallel`` is
    how many independent tables of a layer are written at the same time. A
    full reload takes in the nightly deliveries up to ``night`` as well. With
    ``on_demand`` a table that was never loaded is loaded when it is first read,
    along with those that it is built from and no others.
    """

    spark: SparkSession
    source_dir: str
    root: str
    as_of: dt.date = silver.DEFAULT_AS_OF
    fmt: str = "parquet"
    register: bool = True
    parallel: int = 4
    night: int = 0
    on_demand: bool = False
    store: TableStore = field(init=False)
    hot_keys: dict[str, list] = field(default_factory=dict)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    run: int | None = None

    def __post_init__(self) -> None:
        self.store = TableStore(self.spark, self.root, register=self.register)
        self.store.attach()
        self.hot_keys = self._notes("gold").get("hot", {})

    def _notes(self, layer: str) -> dict:
        return self.store.pointers[layer]["notes"]

    # ------------------------------------------------------------- layers

    def table(self, layer: str, name: str) -> DataFrame:
        if self.on_demand and layer in LAYERS:
            self.require(name)
        return self.store.read(layer, name)

    def require(self, *names: str) -> None:
        """Load the named tables and all that they are built from, as far as they were never loaded."""
        missing, left = set(), list(names)
        while left:
            name = left.pop()
            layer = "bronze" if name in FEEDS else "gold" if name in GOLD_OBJECTS else "silver"
            if name not in missing and self.store.location(layer, name) is None:
                missing.add(name)
                left += BUILT_FROM.get(name, ())
        for load, group in ((self.bronze_load, FEEDS), (self.silver_load, SILVER_OF_FEED.values()), (self.gold_publish, GOLD_OBJECTS)):
            if some := [n for n in group if n in missing]:
                load(some)

    def bronze(self, feed: str) -> DataFrame:
        return self.table("bronze", feed)

    def silver(self, name: str) -> DataFrame:
        return self.table("silver", name)

    def gold(self, name: str) -> DataFrame:
        return self.table("gold", name)

    def _counts(self, recs: list[LoadRecord]) -> DataFrame:
        return self.spark.createDataFrame([(r.table_name, r.rows_loaded) for r in recs], COUNT_SCHEMA)

    def _write_all(self, layer: str, builds: dict[str, Callable[[], DataFrame]], publish: bool = True,
                   notes: dict | None = None, **options) -> list[LoadRecord]:
        """Write several independent tables of one layer as concurrent Spark jobs.

        Small tables then share the cluster instead of queueing behind each
        other. The tables are switched in (``publish``) only after all writes have
        succeeded; if any failed, the first error is raised after the others
        finish, and every table of the layer keeps its previous version.
        """
        recs: dict[str, LoadRecord] = {}
        errors: list[BaseException] = []
        with ThreadPoolExecutor(max_workers=max(1, min(self.parallel, len(builds)))) as pool:
            futures = {pool.submit(lambda n=n, f=f: self.store.write(layer, n, f(), publish=False,
                                                                     **options.get(n, {}))): n
                       for n, f in builds.items()}
            for fut in as_completed(futures):
                try:
                    rec = fut.result()
                except BaseException as exc:
                    errors.append(exc)
                    continue
                recs[futures[fut]] = rec
        if errors:
            raise errors[0]
        if publish:
            self.store.publish([recs[n] for n in builds], notes)
        return [recs[n] for n in builds]

    @_recorded
    def bronze_load(self, only: Collection[str] = tuple(FEEDS)) -> DataFrame:
        """Copy the six feeds, or ``only`` some, typed by their declared schemas, into bronze.

        CSV lines that do not fit the schema are counted as rejected in the
        same pass that writes the rows.
        """
        builds: dict[str, Callable[[], DataFrame]] = {}
        options: dict[str, dict] = {}
        for name in only:
            schema = FEEDS[name]
            if self.fmt == "csv":
                path = feed_path(self.source_dir, name, "csv")
                builds[name] = lambda p=path, s=schema: csv_ingest(self.spark, p, s, keep_corrupt=True)
                options[name] = {"rejected": rejected_flag(), "drop": [CORRUPT]}
            else:
                read = (lambda n: read_feed_until(self.spark, self.source_dir, n, self.night)) if self.night else (
                    lambda n: read_feed(self.spark, self.source_dir, n))
                builds[name] = lambda n=name, read=read: spread_to_cluster(read(n))
        notes = {"applied": list(range(1, self.night + 1))}
        return self._counts(self._write_all("bronze", builds, notes=notes, **options))

    @_recorded
    def silver_load(self, only: Collection[str] = tuple(SILVER_OF_FEED.values())) -> DataFrame:
        """Rebuild the six clean tables, or ``only`` some, from bronze, one load stamp per table."""
        b = self.bronze

        def now() -> dt.datetime:
            return dt.datetime.now().replace(microsecond=0)

        builds = {
            "silver_customers": lambda: silver.silver_customers(b("crm_cust_info"), now()),
            "silver_products": lambda: silver.silver_products(b("crm_prd_info"), now()),
            "silver_sales": lambda: silver.silver_sales(b("crm_sales_details"), now()),
            "silver_demographics": lambda: silver.silver_demographics(b("erp_cust_az12"), self.as_of, now()),
            "silver_locations": lambda: silver.silver_locations(b("erp_loc_a101"), now()),
            "silver_categories": lambda: silver.silver_categories(b("erp_px_cat_g1v2"), now()),
        }
        return self._counts(self._write_all("silver", {n: builds[n] for n in only},
                                            notes={"applied": self._notes("bronze")["applied"]}))

    @_recorded
    def gold_publish(self, only: Collection[str] = GOLD_OBJECTS) -> DataFrame:
        """Build the star and both reports from silver; switch all five in together.

        Each object is written as a new version first: the two dimensions side
        by side, then the fact from the dimension versions just written, then
        both reports from that fact, so keys agree across the five objects.
        Only when all five writes have succeeded are the tables pointed at the
        new versions. With ``only`` some, the others are read as they are.
        """
        s, written = self.silver, {}
        hot = gold.hot_sales_keys(s("silver_sales"), self.store.rows("silver", "silver_sales")) if "fact_sales" in only else self.hot_keys

        def star(name: str) -> DataFrame:
            return self.spark.read.parquet(written[name].path) if name in written else self.store.read("gold", name)

        builds = {
            "dim_customers": lambda: gold.dim_customers(s("silver_customers"), s("silver_demographics"), s("silver_locations")),
            "dim_products": lambda: gold.dim_products(s("silver_products"), s("silver_categories")),
            "fact_sales": lambda: gold.fact_sales(s("silver_sales"), star("dim_products"), star("dim_customers"), hot=hot),
            "report_customers": lambda: reports.report_customers(star("fact_sales"), star("dim_customers"), self.as_of),
            "report_products": lambda: reports.report_products(star("fact_sales"), star("dim_products"), self.as_of),
        }
        for group in GOLD_GROUPS:
            some = [n for n in group if n in only]
            if some:
                recs = self._write_all("gold", {n: lambda n=n: described(builds[n](), n) for n in some}, publish=False)
                written |= {r.table_name: r for r in recs}
        self.store.publish(list(written.values()), {"applied": self._notes("silver")["applied"], "hot": hot})
        self.hot_keys = hot
        return self.spark.createDataFrame([(r.table_name, r.rows_loaded) for r in written.values()],
                                          "object_name string, row_count bigint")

    def _begin_run(self) -> None:
        self.run_id, self.run = uuid.uuid4().hex[:12], None

    def refresh(self) -> DataFrame:
        """Full reload: bronze, silver, then gold; each adds its audit rows.

        A failing step raises after its error is recorded; its layer and those
        after it keep their previous tables, and a rerun over the same feeds
        rebuilds every table from scratch, so it converges to the same state as
        an uninterrupted run.
        """
        first = len(self.store.records)
        self._begin_run()
        self.bronze_load()
        self.silver_load()
        self.gold_publish()
        return self.layer_counts(self.store.records[first:])

    # ------------------------------------------------------------- updates

    def update(self, night: int, delivered: Mapping[str, DataFrame]) -> None:
        """Take in one night's delivery: the rows that it adds to each feed.

        Each layer notes the nights that it holds in the same pointer that switches
        its tables. So a night applied again changes nothing, and after a stop the
        same call goes on with the layers that still lack it.
        """
        self._begin_run()
        if night not in self._notes("bronze")["applied"]:
            self._bronze_add(night, delivered)
        if night not in self._notes("silver")["applied"]:
            self._silver_update(night)
        if night not in self._notes("gold")["applied"]:
            self.gold_publish()

    @_recorded
    def _bronze_add(self, night: int, delivered: Mapping[str, DataFrame]) -> None:
        """Put the delivered rows beside those that bronze has."""
        recs = self._write_all("bronze", {n: lambda df=df: df for n, df in delivered.items()}, publish=False,
                               **{n: {"add": True} for n in delivered})
        notes = self._notes("bronze")
        parts = notes.get("parts", {}) | {str(night): {r.table_name: r.path for r in recs}}
        self.store.publish(recs, {"applied": [*notes["applied"], night], "parts": parts})

    @_recorded
    def _silver_update(self, night: int) -> None:
        """Clean the delivered rows; rework only the customers and products that they name.

        Order lines, demographics, locations and categories are cleaned row by row, so
        theirs are added to what silver has."""
        new = {feed: self.spark.read.parquet(path) for feed, path in self._notes("bronze")["parts"][str(night)].items()}
        now, b, s = dt.datetime.now().replace(microsecond=0), self.bronze, self.silver
        builds: dict[str, tuple[bool, Callable[[], DataFrame]]] = {
            "crm_cust_info": (False, lambda: silver.updated_customers(s("silver_customers"), b("crm_cust_info"), new["crm_cust_info"], now)),
            "crm_prd_info": (False, lambda: silver.updated_products(s("silver_products"), b("crm_prd_info"), new["crm_prd_info"], now)),
            "crm_sales_details": (True, lambda: silver.silver_sales(new["crm_sales_details"], now)),
            "erp_cust_az12": (True, lambda: silver.silver_demographics(new["erp_cust_az12"], self.as_of, now)),
            "erp_loc_a101": (True, lambda: silver.silver_locations(new["erp_loc_a101"], now)),
            "erp_px_cat_g1v2": (True, lambda: silver.silver_categories(new["erp_px_cat_g1v2"], now)),
        }
        changed = {SILVER_OF_FEED[feed]: builds[feed] for feed in new}
        self._write_all("silver", {n: build for n, (_, build) in changed.items()},
                        notes={"applied": [*self._notes("silver")["applied"], night]},
                        **{n: {"add": add} for n, (add, _) in changed.items()})

    def table_rows(self) -> list[tuple[str, str, int]]:
        """(layer, table, rows) of everything published, as counted when it was written."""
        return [(layer, name, table["rows"]) for layer, pointer in self.store.pointers.items()
                for name, table in pointer["tables"].items()]

    def hot_surrogate_keys(self) -> dict[str, list]:
        """Dimension keys of the hot product numbers and customer ids found by the last gold build.

        Read with ``IN`` filters pushed into the dimension scans; a hot natural
        key maps to a few dimension rows, so the lists stay small.
        """
        hot = self.hot_keys or {"product": [], "customer": []}
        prods = (self.gold("dim_products").filter(G.match_key(F.col("product_number")).isin(hot["product"]))
                 .select("product_key").collect()) if hot["product"] else []
        custs = (self.gold("dim_customers").filter(F.col("customer_id").isin(hot["customer"]))
                 .select("customer_key").collect()) if hot["customer"] else []
        return {"product": [r[0] for r in prods], "customer": [r[0] for r in custs]}

    def layer_counts(self, recs: list[LoadRecord]) -> DataFrame:
        return self.spark.createDataFrame([(r.layer, r.table_name, r.rows_loaded) for r in recs],
                                          "layer string, table_name string, row_count bigint")

    # -------------------------------------------------------------- audit

    @property
    def audit_path(self) -> str:
        return os.path.join(self.root, "audit", "load_audit")

    def _next_run(self) -> int:
        fs, at = self.store._hadoop(self.audit_path)
        if not fs.exists(at):
            return 0
        last = self.spark.read.schema(AUDIT_SCHEMA).parquet(self.audit_path).agg(F.max("run")).first()[0]
        return 0 if last is None else last + 1

    def append_audit(self, recs: list[LoadRecord]) -> None:
        """Add the records to the audit table of this root, which no run ever rewrites."""
        if not recs:
            return
        if self.run is None:
            self.run = self._next_run()
        rows = [(self.run_id, r.layer, r.table_name, r.rows_loaded, r.rows_rejected,
                 r.started_at, float(r.seconds), r.error, self.run, r.layer_seconds) for r in recs]
        self.store.append(self.audit_path, self.spark.createDataFrame(rows, AUDIT_SCHEMA))
        self.store._point("audit", "load_audit", self.audit_path)

    def audit(self) -> DataFrame:
        """Audit rows of this instance's latest run."""
        return (self.spark.read.parquet(self.audit_path).filter(F.col("run_id") == self.run_id)
                .drop("run_id", "run", "layer_seconds"))

    def history(self) -> DataFrame:
        """Audit rows of all runs on this root, each beside the rows that the run before loaded."""
        before = W.partitionBy("layer", "table_name").orderBy("run")
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.audit_path).select(
            "run", "layer", "table_name", "rows_loaded", "rows_rejected", F.lag("rows_loaded").over(before).alias("previous_rows"),
            "started_at", "seconds", "layer_seconds", "error")


# ------------------------------------------------------------------- memo

_BUILT: dict[tuple, Warehouse] = {}


def _tag(*parts) -> str:
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:12]


def _rules() -> str:
    """A fingerprint of the code that builds tables, so that tables built by other rules aren't taken over."""
    package = Path(__file__).parent.parent
    files = sorted(f for part in ("functions", "operators", "plans", "sources") for f in (package / part).glob("*.py"))
    return hashlib.sha1(b"".join(f.read_bytes() for f in files)).hexdigest()


def feed_state(spark: SparkSession, source_dir: str) -> tuple:
    """Names, sizes and times of the feeds' files: what changes when a feed is delivered anew."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for name in FEEDS:
        for at in (f"{source_dir}/{name}.parquet", f"{source_dir}/{name}"):
            path = jvm.org.apache.hadoop.fs.Path(at)
            fs = path.getFileSystem(conf)
            if fs.exists(path):
                files = fs.listFiles(path, True)
                while files.hasNext():
                    f = files.next()
                    found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def built_warehouse(spark: SparkSession, source_dir: str, as_of: dt.date = silver.DEFAULT_AS_OF,
                    fmt: str = "parquet") -> Warehouse:
    """A warehouse over ``source_dir``, each table loaded once for each state of the feeds.

    Queries share it, so the star schema is built and stored once and every
    query reads the stored tables (pruned and filtered at the Parquet scan).
    A table is loaded when a query first reads it, with those it is built from.
    Later applications find it by the state of the feeds and load nothing.
    """
    state = feed_state(spark, source_dir)
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir), as_of, fmt, state)
    wh = _BUILT.get(key)
    if wh is None:
        root = lasting_root(spark, "shared-" + _tag(os.path.abspath(source_dir), as_of, fmt, state, _rules()))
        wh = _BUILT[key] = Warehouse(spark, source_dir, root, as_of, fmt, on_demand=True)
    return wh


def published_warehouse(spark: SparkSession, source_dir: str, as_of: dt.date = silver.DEFAULT_AS_OF,
                        fmt: str = "parquet", root: str | None = None) -> Warehouse:
    """The lasting warehouse over ``source_dir``, its tables named in the catalog (``bronze``, ``silver``, ``gold``).

    Without a ``root`` it lies in the folder of ``spark.sql.warehouse.dir``. Opening it loads nothing."""
    root = root or lasting_root(spark, "published-" + _tag(os.path.abspath(source_dir), as_of))
    return Warehouse(spark, source_dir, root, as_of, fmt)


# ------------------------------------------------------------------------
# Independent DuckDB statements of what a full load writes: row counts per table.

def _counts_sql(pairs: list[tuple[str, str]], name_col: str, count_col: str, layer: str | None = None) -> str:
    lead = f"'{layer}' as layer, " if layer else ""
    return "\nunion all ".join(f"select {lead}'{name}' as {name_col}, count(*) as {count_col} from {table}"
                               for name, table in pairs)


BRONZE_LOAD_SQL = _counts_sql([(n, n) for n in FEEDS], "table_name", "rows_loaded")

SILVER_LOAD_SQL = star_sql(_counts_sql([(n, n) for n in SILVER_OF_FEED.values()], "table_name", "rows_loaded"))

GOLD_PUBLISH_SQL = reports.star_sql(
    ", report_customers as (" + reports._REPORT_CUSTOMERS_SELECT + "), report_products as ("
    + reports._REPORT_PRODUCTS_SELECT + ")\n"
    + _counts_sql([(n, n) for n in GOLD_OBJECTS], "object_name", "row_count"))

WAREHOUSE_REFRESH_SQL = reports.star_sql(
    ", report_customers as (" + reports._REPORT_CUSTOMERS_SELECT + "), report_products as ("
    + reports._REPORT_PRODUCTS_SELECT + ")\n"
    + "\nunion all ".join([_counts_sql([(n, n) for n in FEEDS], "table_name", "row_count", "bronze"),
                           _counts_sql([(n, n) for n in SILVER_OF_FEED.values()], "table_name", "row_count",
                                       "silver"),
                           _counts_sql([(n, n) for n in GOLD_OBJECTS], "table_name", "row_count", "gold")]))

PROFILE_TABLES_SQL = WAREHOUSE_REFRESH_SQL.replace("as table_name, count(*) as row_count",
                                                   "as table_name, 'table' as kind, count(*) as row_count")
