"""Typed columns from the JSON properties of events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a column of each type is stored as; json stays text.
STORED = {"bigint": "bigint", "boolean": "boolean", "double": "double", "json": "string", "string": "string"}


def _kind(value: Column) -> Column:
    """``boolean``, ``bigint``, ``double``, ``string`` or ``json`` for a JSON
    value, null for JSON null. Numbers written with a fraction or an exponent, or
    too large for 64 bits, are doubles."""
    schema = F.schema_of_variant(value)
    plain = F.when(schema.isin("BOOLEAN", "BIGINT", "STRING"), F.lower(schema))
    return plain.when(schema == "VOID", F.lit(None)).when(F.regexp_like(schema, F.lit("^(OBJECT|ARRAY)")), "json").otherwise("double")


def with_properties(events: DataFrame) -> DataFrame:
    """``events`` with ``properties``, a map of their top-level properties, null
    where ``props`` isn't a JSON object. An object that names a key twice isn't
    taken for one either."""
    parsed = F.try_parse_json("props")
    is_object = F.startswith(F.schema_of_variant(parsed), F.lit("OBJECT")) & F.regexp_like("props", F.lit(r"\}\s*$"))
    return events.withColumn("properties", F.when(is_object, parsed).cast("map<string,variant>"))


def property_types(events: DataFrame) -> DataFrame:
    """property, column_type, value_count and conflicts per property of
    ``events`` (with ``properties``).

    The kind that most values have is the column's type, where whole and other
    numbers count together. Kinds are counted before they meet, so one property
    that all events have is no hot key.
    """
    values = events.select(F.explode("properties").alias("property", "value")).select("property", _kind(F.col("value")).alias("kind"))
    kinds = values.where("kind is not null").groupBy("property", "kind").agg(F.count("*").alias("n"))
    is_number = F.col("kind").isin("bigint", "double")
    types = (kinds.groupBy("property", F.when(is_number, "number").otherwise(F.col("kind")).alias("family"))
             .agg(F.sum("n").alias("n"), F.when(F.bool_or(F.col("kind") == "double"), "double").otherwise(F.min("kind")).alias("column_type")))
    # Of equally common types the first by name counts.
    return (types.groupBy("property").agg(F.sum("n").alias("value_count"), F.min(F.struct(-F.col("n"), "column_type")).alias("best"), F.max("n").alias("fitting"))
            .select("property", F.col("best.column_type").alias("column_type"), "value_count", (F.col("value_count") - F.col("fitting")).alias("conflicts")))


def column_names(properties: list[str], taken: list[str]) -> dict[str, str]:
    """A column name per property: its own, or a longer one where that is taken
    in any case."""
    used, names = {name.lower() for name in taken}, {}
    for name in properties:
        column = name or "_"
        while column.lower() in used:
            column += "_"
        used.add(column.lower())
        names[name] = column
    return names


def write_typed_events(events: DataFrame, types: DataFrame, path: str) -> None:
    """Writes ``<path>/events``, with one typed column per property instead of
    ``props``, and ``<path>/set_aside``: event_id, property and value of those
    that don't fit their column, and unreadable props with a null property.

    ``types`` comes to the driver, as every property becomes a column, and so it
    also fits into each task: values are compared where they are, as a property
    that all events have would bring them all to one task.
    """
    found = {row.property: row.column_type for row in types.orderBy("property").collect()}
    kept = [name for name in events.columns if name not in {"props", "properties"}]

    def fits(value: Column, column_type: str) -> Column:
        kind = _kind(value)
        return kind.isin("bigint", "double") if column_type == "double" else kind == column_type

    columns = []
    for name, column in column_names(list(found), kept).items():
        value = F.col("properties")[name]
        text = F.to_json(value) if found[name] == "json" else value.cast(STORED[found[name]])
        columns.append(F.when(fits(value, found[name]), text).alias(column))
    events.select(*kept, *columns).write.parquet(f"{path}/events")
    types = types.select("property", "column_type")
    values = events.select("event_id", F.explode("properties").alias("property", "value")).withColumn("kind", _kind(F.col("value")))
    fitting = (F.col("kind") == F.col("column_type")) | (F.col("kind") == "bigint") & (F.col("column_type") == "double")
    conflicts = values.where("kind is not null").join(F.broadcast(types), "property").where(~fitting).select("event_id", "property", F.to_json("value").alias("value"))
    unreadable = events.where("properties is null and props is not null").select("event_id", F.lit(None).cast("string").alias("property"), F.col("props").alias("value"))
    conflicts.union(unreadable).write.parquet(f"{path}/set_aside")
