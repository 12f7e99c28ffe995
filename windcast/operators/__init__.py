"""DataFrame operators: filters, joins, reshaping, time series, sampling, validation."""
