"""Snapshot comparison and event properties on made-up rows."""

import random

from pyspark.sql import functions as F

from marketlens.operators.snapshots import snapshot_changes
from marketlens.session import fresh_dir
from marketlens.sources.properties import property_types, with_properties, write_typed_events


def test_changes_lead_from_one_snapshot_to_the_other(spark):
    random.seed(2)
    value = lambda: random.choice([None, "", "a", "b"])
    old = {n: (value(), value(), random.choice([None, 1.5])) for n in range(400)}
    new = {n: row if n % 7 else (value(), value(), row[2]) for n, row in old.items() if n % 50} | {n: (value(), None, None) for n in range(400, 420)}
    tables = [spark.createDataFrame([(str(n), *row) for n, row in table.items()], "id string, x string, y string, z double") for table in (old, new)]
    expected = {(str(n), "inserted", None) for n in new.keys() - old.keys()} | {(str(n), "removed", None) for n in old.keys() - new.keys()}
    for n in old.keys() & new.keys():
        if old[n] != new[n]:
            expected.add((str(n), "updated", ",".join(name for name, a, b in zip("xyz", old[n], new[n]) if a != b)))
    for range_rows in (3, 1000):
        assert {tuple(row) for row in snapshot_changes(*tables, "id", range_rows).collect()} == expected
    assert snapshot_changes(tables[0], tables[0].repartition(5), "id", 10).isEmpty()
    assert snapshot_changes(tables[0].limit(0), tables[1], "id").count() == len(new)


def test_property_types_and_what_does_not_fit(spark):
    props = ['{"n": 1, "k": "5", "t": true}', '{ "k" : 7, "n": 1.0 }', '{"n": 1e3, "K": null, "k": "x"}', '{"n": "1", "event_id": [1], "big": 12345678901234567890}',
             '{"t": "yes"}', "[1]", "5", "", None, '{"cut": 1', '{"a": 1} and more', "{}"]
    events = with_properties(spark.createDataFrame(list(enumerate(props)), "event_id long, props string"))
    types = property_types(events)
    assert {tuple(row) for row in types.collect()} == {
        ("n", "double", 4, 1), ("k", "string", 3, 1), ("t", "boolean", 2, 1), ("event_id", "json", 1, 0), ("big", "double", 1, 0)}
    path = fresh_dir(spark, "properties")
    write_typed_events(events, types, path)
    typed = spark.read.parquet(f"{path}/events")
    assert dict(typed.dtypes) == {"event_id": "bigint", "n": "double", "k": "string", "t": "boolean", "event_id_": "string", "big": "double"}
    assert [row.n for row in typed.orderBy("event_id").limit(4).collect()] == [1.0, 1.0, 1000.0, None]
    aside = spark.read.parquet(f"{path}/set_aside").orderBy("event_id", F.col("property").asc_nulls_first()).collect()
    assert [tuple(row) for row in aside] == [(1, "k", "7"), (3, "n", '"1"'), (4, "t", '"yes"'), (5, None, "[1]"), (6, None, "5"), (7, None, ""),
                                             (9, None, '{"cut": 1'), (10, None, '{"a": 1} and more')]


def test_values_set_aside_stay_in_their_tasks(spark):
    events = with_properties(spark.range(400, numPartitions=4).selectExpr("id event_id", """if(id % 5 = 0, '{"k": "x"}', '{"k": 1}') props"""))
    path = fresh_dir(spark, "properties")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")
    try:
        write_typed_events(events, property_types(events).checkpoint(), path)
    finally:
        spark.conf.unset(threshold)
    aside = spark.read.parquet(f"{path}/set_aside").groupBy(F.input_file_name()).count().collect()
    assert [row["count"] for row in aside] == [20] * 4
