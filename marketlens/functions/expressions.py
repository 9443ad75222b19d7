"""Column expressions used across the feature tables.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Mean Earth radius in km used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088

# Text given to an order whose first review has neither title nor message.
NO_REVIEW_TEXT = "no review"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(end, start) -> Column:
    """``end - start`` in fractional days at microsecond precision; null if
    either side is null."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(float(MICROS_PER_DAY))


def floor_at_zero(c) -> Column:
    """Negative values become 0.0; null stays null (unlike ``greatest``)."""
    c = _col(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def star_flag(score, stars: int) -> Column:
    """1 when the score equals ``stars``, else 0; a null score gives 0."""
    return F.when(_col(score) == stars, F.lit(1)).otherwise(F.lit(0)).cast("int")


def review_text(title, message) -> Column:
    """Title immediately followed by message; a null part reads as empty, and
    the text 'no review' stands in only when both are null."""
    title, message = _col(title), _col(message)
    return (F.when(title.isNull() & message.isNull(), F.lit(NO_REVIEW_TEXT))
            .otherwise(F.concat_ws("", title, message)))


def haversine_km(lat1, lng1, lat2, lng2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlng = F.radians(_col(lng2)) - F.radians(_col(lng1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    # Rounding can push h a hair above 1 for antipodal points.
    h = F.least(h, F.lit(1.0))
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(h))


def months_active(last, first) -> Column:
    """Months of 30 days between two sales, counting the first month, rounded
    half to even: 15 days and 45 days both give 2."""
    return F.bround(days_between(last, first) / F.lit(30.0) + F.lit(1.0), 0)


def money(c) -> Column:
    """An amount as a decimal with ten places, so that sums are exact and come
    out the same however partial sums meet."""
    return _col(c).cast("decimal(28,10)")


def money_sum(c) -> Column:
    """Exact sum of an amount, as a double; null when every value is null."""
    return F.sum(money(c)).cast("double")
