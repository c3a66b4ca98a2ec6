"""File readers (round trips with odd rows), raw tables and the streaming ingest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.plans.lake import Lake
from pitwall.session import scratch_path
from pitwall.sources import readers
from pitwall.sources.feeds import FEEDS, RESULTS_SCHEMA
from pitwall.streaming import results_stream

# Invented race rows; accents, the \N placeholder, a comma and an empty start time are deliberate.
RACES = [
    (1, 2020, 1, 1, "Grand Prix de Montréal", dt.date(2020, 6, 14), "18:10:00", "https://x.invalid/1"),
    (2, 2020, 2, 1, "Race, with comma", dt.date(2020, 6, 21), "\\N", "https://x.invalid/2"),
    (3, 2020, 2, None, "Ümlaut Ring", None, None, None),
    (3, 2020, 2, None, "Ümlaut Ring", None, None, None),
]


def test_csv_header_round_trip(spark, scratch):
    df = spark.createDataFrame(RACES, FEEDS["races"].struct)
    df.coalesce(1).write.option("header", "true").csv(scratch)
    back = readers.read_csv_header(spark, scratch, FEEDS["races"].schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_csv_untyped_keeps_header_as_row(spark, scratch):
    spark.createDataFrame(RACES[:1], FEEDS["races"].struct).coalesce(1).write.option("header", "true").csv(scratch)
    rows = readers.read_csv_untyped(spark, scratch).collect()
    assert rows[0]._c0 == "race_id" and rows[1]._c4 == "Grand Prix de Montréal"


def test_malformed_typed_field_becomes_null_and_row_survives(spark, scratch):
    spark.createDataFrame([("1,notayear,3,4,n,2020-01-01,\\N,u",)], "value STRING").write.text(scratch)
    row = readers.read_csv_folder(spark, scratch, FEEDS["races"].schema).first()
    assert row.race_id == 1 and row.race_year is None and row.start_time == "\\N"


def test_json_nested_and_multiline_round_trips(spark, scratch):
    # Invented driver rows: a NULL surname inside a present struct, accents and a placeholder code.
    rows = [(1, "a", None, "\\N", ("Zoë", None), dt.date(1990, 1, 2), "British", None),
            (2, "b", 7, "BBB", ("Ann", "de la Vega"), None, " German", "u")]
    df = spark.createDataFrame(rows, FEEDS["drivers"].struct)
    df.write.json(f"{scratch}/lines")
    back = readers.read_json_lines(spark, f"{scratch}/lines", FEEDS["drivers"].schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    doc = df.select(F.to_json(F.struct(*df.columns)).alias("j")).agg(
        F.concat(F.lit("[\n"), F.concat_ws(",\n", F.collect_list("j")), F.lit("\n]")).alias("value"))
    doc.write.text(f"{scratch}/doc")
    multi = readers.read_json_multiline(spark, f"{scratch}/doc", FEEDS["drivers"].schema)
    assert sorted(map(tuple, multi.collect())) == sorted(map(tuple, df.collect()))


def _results(rows):
    return [(rid, race, drv, 6, 1, 1, pos, "1", pos, 1.0, 1, None, None, None, None, None, None, "1", d)
            for rid, race, drv, pos, d in rows]


def test_stream_applies_each_delivery_once_across_restarts(spark):
    schema = StructType.fromDDL(RESULTS_SCHEMA + ", file_date STRING")
    landing = scratch_path(spark, "landing")
    checkpoint = scratch_path(spark, "stream-cp")
    lake = Lake(spark, scratch_path(spark, "lake"), "p_stream_test", "q_stream_test", race_bucket_width=64)
    lake.reset_layers()
    first = _results([(1, 10, 1, 1, "2021-03-21"), (2, 10, 1, 2, "2021-03-21"), (3, 10, 2, 2, "2021-03-21")])
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{landing}/d1")
    results_stream.run_until_caught_up(spark, lake, landing, checkpoint)
    assert sorted((r.result_id, r.position) for r in lake.read("results").collect()) == [(1, 1), (3, 2)]
    before = sorted(map(tuple, lake.read("results").where("result_id = 1").collect()))
    # Restart with the same checkpoint: a new delivery and a repeated one arrive.
    second = _results([(3, 10, 2, 1, "2021-03-28"), (4, 11, 1, 5, "2021-03-28")])
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(f"{landing}/d2")
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{landing}/d1-again")
    results_stream.run_until_caught_up(spark, lake, landing, checkpoint)
    got = sorted((r.result_id, r.position, r.file_date) for r in lake.read("results").collect())
    assert got == [(1, 1, "2021-03-21"), (3, 1, "2021-03-28"), (4, 5, "2021-03-28")]
    assert results_stream.applied_deliveries(lake) == {"2021-03-21", "2021-03-28"}
    # The latest delivery arrives once more: no column changes, load times included.
    state = sorted(map(tuple, lake.read("results").collect()))
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(f"{landing}/d2-again")
    results_stream.run_until_caught_up(spark, lake, landing, checkpoint)
    assert sorted(map(tuple, lake.read("results").collect())) == state
    assert [row for row in state if row[0] == 1] == before
