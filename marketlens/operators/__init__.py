"""Feature operators: each takes a catalog (or DataFrames) and returns a lazy
DataFrame with a documented grain."""

