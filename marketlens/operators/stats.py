"""Statistics over feature tables: least-squares and logistic fits, summary
statistics with exact quartiles, and pairwise correlations.

Fits use Spark ML, whose normal-equation and IRLS solvers reduce the data to
small per-partition matrices that are summed across the cluster; only the
k x k system reaches the driver. Summary statistics and correlations are one
global aggregate each.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TERM_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()),
    T.StructField("t_value", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
])

LOGIT_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()),
])


def _assembled(table: DataFrame, label: str, features: list[str]) -> DataFrame:
    rows = table.select(F.col(label).cast("double").alias("label"),
                        *[F.col(c).cast("double") for c in features]).dropna()
    return VectorAssembler(inputCols=features, outputCol="features").transform(rows)


def _terms_frame(spark: SparkSession, rows, schema) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def ols_regression(table: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Ordinary least squares with intercept: one row per term ('intercept'
    first) with coefficient, standard error, t and two-sided p value."""
    data = _assembled(table, label, features)
    model = LinearRegression(solver="normal", regParam=0.0, elasticNetParam=0.0,
                             fitIntercept=True, standardization=False,
                             featuresCol="features", labelCol="label").fit(data)
    summary = model.summary
    errors, tvalues, pvalues = (summary.coefficientStandardErrors, summary.tValues,
                                summary.pValues)
    # Spark lists the intercept's figures last.
    rows = [("intercept", float(model.intercept), errors[-1], tvalues[-1], pvalues[-1])]
    for i, name in enumerate(features):
        rows.append((name, float(model.coefficients[i]), errors[i], tvalues[i], pvalues[i]))
    return _terms_frame(table.sparkSession, rows, TERM_SCHEMA)


def logistic_regression(table: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Unpenalised maximum-likelihood logit with intercept; standard errors from
    the inverse information matrix at the estimate (IRLS)."""
    data = _assembled(table, label, features)
    model = GeneralizedLinearRegression(family="binomial", link="logit", regParam=0.0,
                                        fitIntercept=True, maxIter=100, tol=1e-10,
                                        featuresCol="features", labelCol="label").fit(data)
    errors = model.summary.coefficientStandardErrors
    rows = [("intercept", float(model.intercept), float(errors[-1]))]
    for i, name in enumerate(features):
        rows.append((name, float(model.coefficients[i]), float(errors[i])))
    return _terms_frame(table.sparkSession, rows, LOGIT_SCHEMA)


def _values_at(table: DataFrame, wanted: dict[str, set[int]], sizes: dict[str, int],
               accuracy: int) -> dict[tuple[str, int], float]:
    """The values at the given positions, from 0, of ascending columns.

    Each pass guesses the values from quantile sketches and counts exactly how
    many rows lie below and at each guess. A guess that covers its position is
    the answer; the others close in on it, by a factor of about ``accuracy`` a
    pass. Only counts leave the tasks, and no column is sorted.
    """
    found: dict[tuple[str, int], float] = {}
    # Per position: the open interval that holds its value, and the rows below.
    left = {(c, at): (None, None, 0, sizes[c]) for c, places in wanted.items() for at in places}
    while left:
        inside = {}
        for (c, at), (low, high, below, size) in left.items():
            place = (at - below + 0.5) / size
            inside.setdefault((c, low, high), set()).update(
                min(max(place + step / accuracy, 0.0), 1.0) for step in (-2, 0, 2))

        def held(c: str, low: float | None, high: float | None) -> F.Column:
            keep = F.lit(True)
            keep = keep if low is None else keep & (F.col(c) > low)
            return F.when(keep if high is None else keep & (F.col(c) < high), F.col(c))

        guessed = table.agg(*(F.percentile_approx(held(*key), sorted(places), accuracy)
                              for key, places in inside.items())).first()
        guesses = sorted({(key[0], value) for key, values in zip(inside, guessed) for value in values or []})
        counts = table.agg(*(count for c, value in guesses for count in
                             (F.count_if(F.col(c) < value), F.count_if(F.col(c) == value)))).first()
        known = {guess: counts[2 * n:2 * n + 2] for n, guess in enumerate(guesses)}
        for (c, at), (low, high, below, size) in list(left.items()):
            upto = below + size
            for (column, value), (under, equal) in known.items():
                if column != c:
                    continue
                if under <= at < under + equal:
                    found[c, at] = value
                elif under + equal <= at and under + equal >= below:
                    low, below = value, under + equal
                elif under > at and under <= upto:
                    high, upto = value, under
            left[c, at] = (low, high, below, upto - below)
        left = {key: state for key, state in left.items() if key not in found}
    return found


def _doubles(table: DataFrame, columns: list[str]) -> DataFrame:
    return table.select(*(F.col(c).cast("double").alias(c) for c in columns))


def _quantiles(table: DataFrame, sizes: dict[str, int], quantiles, accuracy: int) -> dict[tuple[str, float], float]:
    places = {(c, q): divmod(q * (n - 1), 1) for c, n in sizes.items() if n for q in quantiles}
    wanted: dict[str, set[int]] = {}
    for (c, _), (at, rest) in places.items():
        wanted.setdefault(c, set()).update({int(at), int(at) + (rest > 0)})
    values = _values_at(table, wanted, sizes, accuracy)
    return {(c, q): values[c, int(at)] + (values[c, int(at) + (rest > 0)] - values[c, int(at)]) * rest
            for (c, q), (at, rest) in places.items()}


def exact_quantiles(table: DataFrame, columns: list[str],
                    quantiles=(0.25, 0.5, 0.75), accuracy: int = 10_000) -> DataFrame:
    """Exact linear-interpolation quantiles per column: the value at position
    q*(n-1) of the ascending column, counted from 0, interpolated between its
    two neighbours. Returns (column_name, q, value). Reads ``table`` a few
    times: pass one that is stored."""
    data = _doubles(table, columns)
    sizes = data.agg(*(F.count(c).alias(c) for c in columns)).first().asDict()
    rows = [(c, float(q), value) for (c, q), value in _quantiles(data, sizes, quantiles, accuracy).items()]
    return table.sparkSession.createDataFrame(rows, "column_name string, q double, value double")


def summary_statistics(table: DataFrame, columns: list[str],
                       accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of each
    numeric column; all figures doubles except the count. Reads ``table`` a few
    times: pass one that is stored. A column without values has no row."""
    data = _doubles(table, columns)
    figures = {"n": F.count, "mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max}
    basic = data.agg(*(figure(c) for c in columns for figure in figures.values())).first()
    by_column = {c: dict(zip(figures, basic[len(figures) * n:])) for n, c in enumerate(columns)}
    quartiles = _quantiles(data, {c: row["n"] for c, row in by_column.items()}, (0.25, 0.5, 0.75), accuracy)
    rows = [(c, row["n"], row["mean"], row["stddev"], row["min"], *(quartiles[c, q] for q in (0.25, 0.5, 0.75)), row["max"])
            for c, row in by_column.items() if row["n"]]
    return table.sparkSession.createDataFrame(
        rows, "column_name string, n bigint, mean double, stddev double, min double, p25 double, p50 double, p75 double, max double")


def pairwise_correlations(table: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every unordered pair of columns, names in byte
    order; null when a column has zero variance. One global aggregate."""
    names = sorted(columns)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    doubles = table.select(*[F.col(c).cast("double").alias(c) for c in names])
    # covariance / (deviation x deviation) with try_divide: a constant column
    # gives null instead of a division error.
    correlation = [F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))
                   for a, b in pairs]
    agg = doubles.agg(*[c.alias(f"c{i}") for i, c in enumerate(correlation)])
    cells = F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                               F.col(f"c{i}").alias("correlation"))
                      for i, (a, b) in enumerate(pairs)])
    out = agg.select(F.inline(cells))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("correlation")))
    return out.select("column_a", "column_b",
                      F.when(F.col("correlation").isNull() | F.isnan("correlation"),
                             F.lit(None).cast("double")).otherwise(bounded).alias("correlation"))
