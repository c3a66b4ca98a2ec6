"""Declarative specifications of the eight raw feeds of a delivery.

A delivery is a folder named by its date (``<raw root>/<file_date>/``) holding six files
and two folders. Each spec says how the feed is stored, which fixed schema binds it, how
its columns are renamed on the way into the processed layer and how it is loaded there.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

# Fixed raw schemas of the feeds, in the column order the files carry.
CIRCUITS_SCHEMA = (
    "circuit_id BIGINT, circuit_ref STRING, circuit_name STRING, location STRING, country STRING, "
    "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
)
RACES_SCHEMA = (
    "race_id BIGINT, race_year INT, round INT, circuit_id BIGINT, race_name STRING, race_date DATE, "
    "start_time STRING, url STRING"
)
CONSTRUCTORS_SCHEMA = (
    "constructor_id BIGINT, constructor_ref STRING, constructor_name STRING, nationality STRING, url STRING"
)
DRIVERS_SCHEMA = (
    "driver_id BIGINT, driver_ref STRING, car_number INT, code STRING, "
    "driver_name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"
)
RESULTS_SCHEMA = (
    "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, car_number INT, grid INT, "
    "finish_position INT, position_text STRING, position_order INT, points FLOAT, laps INT, "
    "race_time STRING, milliseconds INT, fastest_lap INT, fastest_lap_rank INT, fastest_lap_time STRING, "
    "fastest_lap_speed FLOAT, status_id STRING"
)
PIT_STOPS_SCHEMA = (
    "race_id BIGINT, driver_id BIGINT, stop STRING, lap INT, clock_time STRING, duration STRING, milliseconds INT"
)
LAP_TIMES_SCHEMA = (
    "race_id BIGINT, driver_id BIGINT, lap INT, running_position INT, lap_time STRING, milliseconds INT"
)
QUALIFYING_SCHEMA = (
    "qualify_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, car_number INT, "
    "qualifying_position INT, q1 STRING, q2 STRING, q3 STRING"
)


@dataclass(frozen=True)
class FeedSpec:
    """How one feed is delivered and how it lands in the processed layer.

    Attributes:
        name: feed and processed table name.
        path: entry under the delivery folder (a file, or a folder of files).
        fmt: ``csv`` or ``json``.
        options: reader options (header, multiLine).
        schema: DDL of the raw columns, in file order.
        renames: raw column -> processed column.
        drops: raw columns left out of the processed table.
        load: ``overwrite`` (dimension, replaced whole) or ``upsert`` (fact, merged by key).
        keys: merge key of an upserted feed.
        partition: partition column of the processed table, if any.
        dedupe_keys: for feeds de-duplicated per business key before the merge.
    """

    name: str
    path: str
    fmt: str
    options: dict = field(default_factory=dict)
    schema: str = ""
    renames: dict = field(default_factory=dict)
    drops: tuple = ()
    load: str = "overwrite"
    keys: tuple = ()
    partition: str | None = None
    dedupe_keys: tuple = ()

    @property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def raw_columns(self) -> list[str]:
        return self.struct.fieldNames()

    @property
    def is_folder(self) -> bool:
        return not self.path.endswith((".csv", ".json"))


FEEDS: dict[str, FeedSpec] = {
    "circuits": FeedSpec(
        name="circuits",
        path="circuits.csv",
        fmt="csv",
        options={"header": "true"},
        schema=CIRCUITS_SCHEMA,
        renames={"circuit_name": "name", "lat": "latitude", "lng": "longitude", "alt": "altitude"},
        drops=("url",),
    ),
    "races": FeedSpec(
        name="races",
        path="races.csv",
        fmt="csv",
        options={"header": "true"},
        schema=RACES_SCHEMA,
        renames={"race_name": "name"},
        drops=("url", "race_date", "start_time"),
        partition="race_year",
    ),
    "constructors": FeedSpec(
        name="constructors",
        path="constructors.json",
        fmt="json",
        schema=CONSTRUCTORS_SCHEMA,
        renames={"constructor_name": "name"},
        drops=("url",),
    ),
    "drivers": FeedSpec(
        name="drivers",
        path="drivers.json",
        fmt="json",
        schema=DRIVERS_SCHEMA,
        renames={"car_number": "number"},
        drops=("url", "driver_name"),
    ),
    "results": FeedSpec(
        name="results",
        path="results.json",
        fmt="json",
        schema=RESULTS_SCHEMA,
        renames={
            "car_number": "number",
            "finish_position": "position",
            "race_time": "time",
            "fastest_lap_rank": "rank",
        },
        drops=("status_id",),
        load="upsert",
        keys=("result_id", "race_id"),
        partition="race_id",
        dedupe_keys=("race_id", "driver_id"),
    ),
    "pit_stops": FeedSpec(
        name="pit_stops",
        path="pit_stops.json",
        fmt="json",
        options={"multiLine": "true"},
        schema=PIT_STOPS_SCHEMA,
        renames={"clock_time": "time"},
        load="upsert",
        keys=("race_id", "driver_id", "stop"),
        partition="race_id",
    ),
    "lap_times": FeedSpec(
        name="lap_times",
        path="lap_times",
        fmt="csv",
        schema=LAP_TIMES_SCHEMA,
        renames={"running_position": "position", "lap_time": "time"},
        load="upsert",
        keys=("race_id", "driver_id", "lap"),
        partition="race_id",
    ),
    "qualifying": FeedSpec(
        name="qualifying",
        path="qualifying",
        fmt="json",
        options={"multiLine": "true"},
        schema=QUALIFYING_SCHEMA,
        renames={"car_number": "number", "qualifying_position": "position"},
        load="upsert",
        keys=("qualify_id", "race_id"),
        partition="race_id",
    ),
}

# Load order of one delivery: dimensions first, then facts.
FEED_ORDER = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying")
