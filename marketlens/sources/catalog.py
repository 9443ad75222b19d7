"""A catalog of the marketplace tables: name -> lazy DataFrame.

Tables are read from a lake folder holding ``<name>.parquet`` (a file or a
folder of part files) with the declared schemas. Each table is scanned lazily
and the same DataFrame object is handed out on every access, so plans that
use a table twice share one scan and Spark can reuse the exchange.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import TABLE_SCHEMAS


class Catalog(Mapping):
    """Read-only mapping of table name to DataFrame."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def with_tables(self, **tables: DataFrame) -> "Catalog":
        """A copy with some tables replaced, e.g. by a filtered subset."""
        merged = dict(self._tables)
        merged.update(tables)
        return Catalog(merged)


class ParquetCatalog(Catalog):
    """Tables read on first use from ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str, names=None):
        self._spark = spark
        self._root = root.rstrip("/")
        self._names = list(names or TABLE_SCHEMAS)
        super().__init__({})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if name not in self._names:
                raise KeyError(name)
            self._tables[name] = read_table(self._spark, self._root, name)
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def with_tables(self, **tables: DataFrame) -> Catalog:
        return Catalog({name: self[name] for name in self._names}).with_tables(**tables)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table with its declared schema (unknown tables are inferred)."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def load_catalog(spark: SparkSession, root: str) -> ParquetCatalog:
    """The nine marketplace tables under ``root``."""
    return ParquetCatalog(spark, root)
