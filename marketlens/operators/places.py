"""Standard city names from free-text addresses."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCES = (("customers", "customer"), ("sellers", "seller"), ("geolocation", "geolocation"))


@cache
def _accented() -> tuple[str, str]:
    """All letters that come with marks, and the same letters without them."""
    found = {}
    for letter in map(chr, range(0x80, sys.maxunicode + 1)):
        parts = unicodedata.normalize("NFD", letter)
        plain = [part for part in parts if not unicodedata.category(part).startswith("M")]
        if len(plain) == 1 < len(parts):
            found[letter] = plain[0]
    return "".join(found), "".join(found.values())


def clean_city(city: Column, state: Column) -> Column:
    """A city without accents, in lower case, with single spaces, and without
    its state's code at the end: 'São Xavi - PR ' in PR gives 'sao xavi'."""
    plain = F.regexp_replace(F.translate(city, *_accented()), r"\p{M}+", "")
    plain = F.trim(F.regexp_replace(F.lower(plain), r"(?U)\s+", " "))
    ending = F.concat(F.lit(" - "), F.lower(state))
    return F.when(F.endswith(plain, ending), F.left(plain, F.length(plain) - F.length(ending))).otherwise(plain)


def _most_common(counted: DataFrame, name: str) -> DataFrame:
    """Per prefix, the value of ``name`` on most rows, ties to the first in
    byte order, and its rows."""
    votes = (counted.where(F.col(name).isNotNull()).groupBy("zip_code_prefix", name).agg(F.sum("rows").alias("votes")))
    best = F.min(F.struct((-F.col("votes")).alias("less"), name))
    return votes.groupBy("zip_code_prefix").agg(best.alias("best")).select(
        "zip_code_prefix", f"best.{name}", (-F.col("best.less")).alias(f"{name}_rows"))


def place_directory(catalog) -> DataFrame:
    """One standard city and state per zip prefix, from every address and map
    point. Equal addresses are counted first, so each spelling is cleaned once
    per prefix."""
    rows = None
    for table, prefix in SOURCES:
        part = catalog[table].select(F.col(f"{prefix}_zip_code_prefix").alias("zip_code_prefix"),
                                     F.col(f"{prefix}_city").alias("stored"), F.col(f"{prefix}_state").alias("state"))
        rows = part if rows is None else rows.unionAll(part)
    counted = (rows.groupBy("zip_code_prefix", "stored", "state").agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("city", clean_city(F.col("stored"), F.col("state"))))
    totals = counted.groupBy("zip_code_prefix").agg(
        F.sum("rows").alias("address_rows"), F.count_distinct("stored").alias("spellings"))
    return (totals.join(_most_common(counted, "city"), "zip_code_prefix", "left")
            .join(_most_common(counted, "state"), "zip_code_prefix", "left")
            .select("zip_code_prefix", "city", "state", "address_rows", "spellings",
                    (F.col("city_rows") / F.col("address_rows")).alias("city_share")))
