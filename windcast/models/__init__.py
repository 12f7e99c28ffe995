"""Zone models: scaling statistics, regression fits, cross-validation, a data-parallel network."""
