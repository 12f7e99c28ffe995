"""Loading delivered files, kept as rows of file contents, into the forecast and market tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windcast.functions.timekeys import run_time_from_name
from windcast.plans.ingest import replace_station_snapshot
from windcast.schemas import MARKET_DATASETS
from windcast.session import materialize
from windcast.sources.archives import decode_placemarks, parse_archive_files
from windcast.sources.sinks import ForecastTable, MonthTable


def load_archive_files(files: DataFrame, loaded: DataFrame, table: ForecastTable, stations_path: str) -> DataFrame:
    """Append the runs of zipped archives that are not loaded yet; returns the new forecast rows.

    ``files`` has ``path``, ``file_name``, ``received_at`` and ``content``; ``loaded`` has the
    ``time_of_prediction`` of known runs, which are skipped before any file is unpacked. If several
    files of a run hold a station, the latest one gives its rows. The stations of the newest run
    replace the table at ``stations_path``; without new runs it stays as it is.
    """
    known = loaded.union(table.loaded_runs()).select("time_of_prediction").distinct()
    pending = files.withColumn("time_of_prediction", run_time_from_name("file_name")).join(known, "time_of_prediction", "left_anti")
    # A delivery is told apart by its whole path; its name comes first, since it carries the run.
    named = F.concat_ws("|", "file_name", F.replace("path", F.lit("/"), F.lit("|")))
    placemarks, steps = parse_archive_files(pending.select(named.alias("path"), "content", F.col("received_at").alias("modificationTime")))
    latest = F.max_by(F.struct(*placemarks.columns), F.struct("received_at", "file_name"))
    placemarks = materialize(placemarks.groupBy(run_time_from_name("file_name"), "station_name").agg(latest.alias("p")).select("p.*"))
    rows = materialize(decode_placemarks(placemarks, steps))
    table.write_runs(rows)
    if not placemarks.isEmpty():
        replace_station_snapshot(files.sparkSession, placemarks, stations_path)
    return rows


def market_file_rows(files: DataFrame, dataset: str) -> DataFrame:
    """Typed rows of a dataset's market files; of a region's files of one name the latest counts.

    Files are UTF-16 text with tabs and a header. Leading blanks of a field are removed, and an
    empty field is null.
    """
    meta = MARKET_DATASETS[dataset]
    latest = files.where(F.col("file_name").endswith(f"_{meta['file_suffix']}.csv")).groupBy("region", "file_name")
    latest = latest.agg(F.max_by("content", F.struct("received_at", "path")).alias("content"))
    lines = latest.select(F.posexplode(F.split(F.decode("content", "UTF-16"), "\r?\n")).alias("at", "line")).where("at > 0 and line != ''")
    fields = lines.select(F.split("line", "\t").alias("fields"))

    def typed(i: int, kind: T.DataType):
        text = F.nullif(F.ltrim(F.get("fields", F.lit(i))), F.lit(""))
        return text if isinstance(kind, T.StringType) else F.trim(text).try_cast(kind)

    return fields.select(*[typed(i, f.dataType).alias(f.name) for i, f in enumerate(meta["schema"].fields)])


def load_market_files(files: DataFrame, tables: dict[str, MonthTable]) -> DataFrame:
    """Replace each delivered month in its dataset's table; returns the tables' rows in one layout."""
    out = None
    for dataset, table in tables.items():
        rows = materialize(market_file_rows(files, dataset))
        table.replace_months(rows, [tuple(r) for r in rows.select("year", "month").distinct().collect()])
        value, *further = MARKET_DATASETS[dataset]["values"]
        has = lambda name: F.col(name) if name in table.schema.names else F.lit(None).cast("string")
        part = table.read().select(
            F.lit(MARKET_DATASETS[dataset]["file_suffix"]).alias("dataset"),
            *["year", "month", "day", "datetime", "resolutioncode", "areacode", "areatypecode", "areaname", "mapcode"],
            has("productiontype").alias("productiontype"),
            F.col(value).alias("value"),
            (F.col(further[0]) if further else F.lit(None).cast("double")).alias("consumption"),
            has("currency").alias("currency"),
            "updatetime",
        )
        out = part if out is None else out.unionByName(part)
    return out
