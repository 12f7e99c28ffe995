"""Writers: run-partitioned forecast table, month-partitioned market tables, exports.

Writes are idempotent: a partition (run or month) is always replaced whole
with dynamic partition overwrite, so repeating a load, or retrying it after a
lost executor, gives the same table.  Rewrites of stored partitions are first
written to a staging folder and then swapped in, because Spark cannot
overwrite files it is still reading.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windcast.functions.timekeys import run_id
from windcast.schemas import FORECASTS

RUN_PARTITION = "run"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def has_data(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return False
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(jpath))


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def clear_partitions(spark: SparkSession, path: str, schema: T.StructType, partition_cols: list[str],
                     values: list[dict]) -> None:
    """Empty whole partitions (``values``: one dict of partition values each).

    Runs an ``INSERT OVERWRITE ... PARTITION (...)`` with no rows through a
    temporary external table over ``path``, so Spark itself replaces the
    partition's files.
    """
    if not values:
        return
    name = f"windcast_tmp_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(partition_cols)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({parts}) LOCATION '{path}'")
    try:
        data_cols = [f.name for f in schema.fields if f.name not in partition_cols]
        nulls = ", ".join(f"CAST(NULL AS {schema[c].dataType.simpleString()})" for c in data_cols)
        for spec in values:
            spec_sql = ", ".join(f"{k} = '{v}'" for k, v in spec.items())
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({spec_sql})")
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec_sql}) SELECT {nulls} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class ForecastTable:
    """The forecast table: Parquet partitioned by run (``run=yyyyMMddHH``).

    A small run manifest (``_runs``, hidden from partition discovery) records
    every stored run and whether it has been checked against a retention
    rule.  Finding loaded runs and the runs retention must look at then needs
    neither a listing of all run folders nor a scan of the rows.
    """

    MANIFEST = "_runs"
    UNCHECKED, EMPTY = "unchecked", "empty"
    # Up to this many runs are read by their folder paths; more through the
    # whole table's listing with a partition filter.
    EXPLICIT_PATHS_MAX = 32

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._cached: DataFrame | None = None

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType(FORECASTS.fields + [T.StructField(RUN_PARTITION, T.StringType())])

    # -- manifest -------------------------------------------------------------

    _MANIFEST_SCHEMA = "run string, run_time timestamp_ntz, state string, version long, received_at timestamp_ntz"

    def manifest(self) -> dict[str, tuple]:
        """Run id -> (run time, state), latest record per run."""
        mpath = f"{self.path}/{self.MANIFEST}"
        if not has_data(self.spark, mpath):
            return self._bootstrap_manifest()
        rows = self.spark.read.schema(self._MANIFEST_SCHEMA).parquet(mpath).collect()
        latest: dict[str, tuple] = {}
        for r in sorted(rows, key=lambda r: r["version"]):
            latest[r["run"]] = (r["run_time"], r["state"])
        return latest

    def _bootstrap_manifest(self) -> dict[str, tuple]:
        """Manifest of a table written without one: its run folders, all unchecked."""
        if not _exists(self.spark, self.path):
            return {}
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        runs = {}
        for st in fs.listStatus(jpath):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(f"{RUN_PARTITION}="):
                rid = name.split("=", 1)[1]
                runs[rid] = (dt.datetime.strptime(rid, "%Y%m%d%H"), self.UNCHECKED)
        if runs:
            self.record({r: v[1] for r, v in runs.items()}, {r: v[0] for r, v in runs.items()})
        return runs

    def deliveries(self) -> DataFrame:
        """``(time_of_prediction, stored_at)``: stored runs with the arrival of the delivery they hold, null if unknown."""
        mpath = f"{self.path}/{self.MANIFEST}"
        if not self.stored_runs():
            return self.spark.createDataFrame([], "time_of_prediction timestamp_ntz, stored_at timestamp_ntz")
        records = self.spark.read.schema(self._MANIFEST_SCHEMA).parquet(mpath)
        latest = records.groupBy("run").agg(F.max_by("run_time", "version").alias("time_of_prediction"), F.max_by("state", "version").alias("state"),
                                            F.max("received_at").alias("stored_at"))
        return latest.where(F.col("state") != self.EMPTY).select("time_of_prediction", "stored_at")

    def record(self, states: dict[str, str], times: dict[str, dt.datetime] | None = None,
               received: dict[str, dt.datetime] | None = None) -> None:
        """Append manifest records (run id -> state), with the arrival of the delivery for newly written runs."""
        if not states:
            return
        known = {} if times is not None else self.manifest()
        version = time.time_ns()
        rows = [(r, (times or {}).get(r) or known.get(r, (None,))[0], st, version, (received or {}).get(r)) for r, st in states.items()]
        self.spark.createDataFrame(rows, self._MANIFEST_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{self.path}/{self.MANIFEST}")

    def stored_runs(self) -> dict[str, tuple]:
        """Runs holding rows: run id -> (run time, state)."""
        return {r: v for r, v in self.manifest().items() if v[1] != self.EMPTY}

    # -- rows -----------------------------------------------------------------

    def exists(self) -> bool:
        return bool(self.stored_runs())

    def read_with_run(self, runs: list[str] | None = None) -> DataFrame:
        """Rows with the run partition column, of all runs or of the given ones.

        The full-table file listing is kept until the next write through this
        object, so repeated reads between writes list the run folders once.
        """
        if runs is not None:
            if not runs:
                return self.spark.createDataFrame([], self.stored_schema)
            if len(runs) > self.EXPLICIT_PATHS_MAX:
                # Many runs: one listing of the table, pruned to the runs by
                # partition filter, instead of one listing per run folder.
                return self.read_with_run().where(F.col(RUN_PARTITION).isin(list(runs)))
            paths = [f"{self.path}/{RUN_PARTITION}={r}" for r in runs]
            return self.spark.read.schema(self.stored_schema).option("basePath", self.path).parquet(*paths)
        if self._cached is None:
            if not self.exists():
                return self.spark.createDataFrame([], self.stored_schema)
            self._cached = self.spark.read.schema(self.stored_schema).option("basePath", self.path).parquet(self.path)
        return self._cached

    def read(self) -> DataFrame:
        """All rows, in table column order."""
        return self.read_with_run().select(*[f.name for f in FORECASTS.fields])

    def loaded_runs(self) -> DataFrame:
        """One row per stored run time (from the manifest)."""
        times = sorted({v[0] for v in self.stored_runs().values()})
        return self.spark.createDataFrame([(t.isoformat(sep=" "),) for t in times], "t string") \
            .select(F.to_timestamp_ntz("t").alias("time_of_prediction"))

    def write_runs(self, rows: DataFrame, runs: dict[str, dt.datetime] | None = None,
                   received: dict[str, dt.datetime] | None = None) -> None:
        """Append whole runs; a run already stored is replaced, so retries are idempotent.

        A very large run is always split over several tasks; many small runs
        are spread over all tasks by range partitioning on (run, station).
        """
        out = rows.select(*[f.name for f in FORECASTS.fields]).withColumn(RUN_PARTITION, run_id("time_of_prediction"))
        if runs is None:
            runs = {r[0]: r[1] for r in out.groupBy(RUN_PARTITION).agg(F.max("time_of_prediction")).collect()}
        if not runs:
            return
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions", "200"))
        if len(runs) <= n:
            # A few runs (an hourly load): rebalance by run; adaptive execution
            # splits a run too large for one task, and no sampling pass is needed.
            ranged = out.hint("rebalance", RUN_PARTITION)
        else:
            # Many runs (a bulk load): range partitions keep every task writing
            # its own stretch of runs in parallel.
            ranged = out.repartitionByRange(n, RUN_PARTITION, "stationid")
        if self.stored_runs():
            overwrite_partitions(ranged, self.path, [RUN_PARTITION])
        else:
            # A table without runs (and without run folders, or the manifest
            # would list them): a plain append skips dynamic overwrite's
            # staging and per-partition moves.
            ranged.write.mode("append").partitionBy(RUN_PARTITION).parquet(self.path)
        self._cached = None
        self.record({r: self.UNCHECKED for r in runs}, runs, received)

    def rewrite_runs(self, keep, runs: list[str], staging: str) -> list[str]:
        """Keep only rows satisfying ``keep`` (a Column) in the given run partitions.

        The kept rows of those runs are staged, then swapped in per run; runs
        left without rows are emptied.  Returns the emptied runs.
        """
        if not runs:
            return []
        current = self.read_with_run(runs)
        current.where(keep).write.mode("overwrite").partitionBy(RUN_PARTITION).parquet(staging)
        staged = self.spark.read.schema(self.stored_schema).option("basePath", staging).parquet(staging) \
            if has_data(self.spark, staging) else self.spark.createDataFrame([], self.stored_schema)
        survivors = {r[0] for r in staged.select(RUN_PARTITION).distinct().collect()}
        if survivors:
            overwrite_partitions(staged, self.path, [RUN_PARTITION])
        self._cached = None
        emptied = [r for r in runs if r not in survivors]
        clear_partitions(self.spark, self.path, self.stored_schema, [RUN_PARTITION],
                         [{RUN_PARTITION: r} for r in emptied])
        if emptied:
            self.record({r: self.EMPTY for r in emptied})
        return emptied


class MonthTable:
    """A market table partitioned by ``year`` and ``month``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def exists(self) -> bool:
        return has_data(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(self.path)
        return df.select(*[f.name for f in self.schema.fields])

    def replace_months(self, rows: DataFrame, months: list[tuple[int, int]]) -> None:
        """Replace each listed month whole with its rows; rows of other months are rejected.

        A listed month without rows is emptied.
        """
        allowed = F.lit(False)
        for y, m in months:
            allowed = allowed | ((F.col("year") == y) & (F.col("month") == m))
        keep = rows.where(allowed).select(*[f.name for f in self.schema.fields])
        overwrite_partitions(keep.hint("rebalance", "year", "month"), self.path, ["year", "month"])
        present = {(r[0], r[1]) for r in keep.select("year", "month").distinct().collect()}
        missing = [{"year": y, "month": m} for y, m in months if (y, m) not in present]
        clear_partitions(self.spark, self.path, self.schema, ["year", "month"], missing)


def export_csv(df: DataFrame, path: str, header: bool = True, null_value: str = "") -> None:
    """UTF-8 CSV, one file per partition, optionally with a header line."""
    (
        df.write.mode("overwrite")
        .option("header", str(header).lower())
        .option("nullValue", null_value)
        .option("emptyValue", "")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def local_path(path: str) -> str | None:
    """Local file system path for ``file:`` or plain paths, else None."""
    if path.startswith("file:"):
        return path[5:]
    return path if "://" not in path else None


def ensure_dir(path: str) -> None:
    lp = local_path(path)
    if lp:
        os.makedirs(lp, exist_ok=True)
