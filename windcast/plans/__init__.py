"""Query plans: forecast features, market series, ingest, training and serving."""
