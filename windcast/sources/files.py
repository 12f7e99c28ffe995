"""Monthly market files and the installed-capacity file.

Market files are UTF-16, tab-separated text with one header line; columns are
taken by position with the declared names, leading blanks are stripped, and
values are converted to the declared types (an empty number is null).
``multiLine`` is required for UTF-16 input: without it Spark splits lines on
single bytes and produces spurious rows.  Each file is read by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windcast.schemas import CAPACITY, MARKET_DATASETS, ZONES

_TIME_FORMATS = ["yyyy-MM-dd HH:mm:ss.SSS", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd"]


def _to_type(c: Column, dtype: T.DataType) -> Column:
    text = F.nullif(F.trim(c), F.lit(""))
    if isinstance(dtype, T.TimestampNTZType):
        return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in _TIME_FORMATS]).cast("timestamp_ntz")
    if isinstance(dtype, T.StringType):
        return F.ltrim(c)
    return text.try_cast(dtype)


def read_market_file(spark: SparkSession, path: str, dataset: str, encoding: str = "UTF-16") -> DataFrame:
    """One or more monthly market files of a dataset (generation, wind_solar, prices)."""
    schema: T.StructType = MARKET_DATASETS[dataset]["schema"]
    raw_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        spark.read.schema(raw_schema)
        .option("sep", "\t")
        .option("encoding", encoding)
        .option("header", "true")
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "true")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return raw.select(*[_to_type(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def read_capacity_file(spark: SparkSession, path: str) -> DataFrame:
    """Semicolon-separated installed capacity with a header: datum and one column per zone."""
    raw = spark.read.option("sep", ";").option("header", "true").csv(path)
    cols = {c.strip(): c for c in raw.columns}
    out = [_to_type(F.col(cols["datum"]), T.TimestampNTZType()).alias("datum")]
    for zone, (_m, cap_col) in ZONES.items():
        src = cols.get(zone) or cols.get(cap_col)
        out.append((_to_type(F.col(src), T.DoubleType()) if src else F.lit(None).cast("double")).alias(cap_col))
    return raw.select(*out).select(*[f.name for f in CAPACITY.fields])
