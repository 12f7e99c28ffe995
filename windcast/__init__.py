"""windcast: wind generation forecasting on Spark.

Ingests versioned point weather forecasts and monthly power-market files,
derives wind power features, aligns and gap-fills quarter-hour series, builds
training matrices, trains one regression model per German control zone and
scores new forecast runs.  Everything is expressed with DataFrames, Spark SQL
functions, MLlib and Structured Streaming so the work scales with the cluster.
"""

__all__ = ["schemas", "session"]
