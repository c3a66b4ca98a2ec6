"""The state of an index that lives in a folder and is opened again by later sessions."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from pitwall.session import path_exists


class StateLog:
    """One row for each state of an index; the newest one counts.

    A change first writes its data to new folders and then the state that names them. What a
    change left behind that broke off is named by no state, so nobody reads it. One writer at a
    time.
    """

    SCHEMA = "number long, state string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.number = spark, f"{path}/states", 0

    def read(self) -> dict:
        """The newest state; empty for a new index."""
        if not path_exists(self.spark, self.path):
            return {}
        newest = self.spark.read.schema(self.SCHEMA).parquet(self.path).orderBy("number", ascending=False).first()
        if newest is None:
            return {}
        self.number = newest.number
        return json.loads(newest.state)

    def write(self, state: dict) -> None:
        self.number += 1
        self.spark.createDataFrame([(self.number, json.dumps(state))], self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
