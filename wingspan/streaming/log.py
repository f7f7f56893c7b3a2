"""A log of arrivals: tables that only ever grow by whole entries.

Each entry's tables are written to a folder of their own, and one row in table
``done`` then makes the entry count. A run that stops before that leaves an
unlisted folder and nothing else, so what has been taken in before is never at
risk, and taking in an arrival twice adds it once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wingspan.streaming import state


class EntryLog:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def entries(self) -> dict[str, str]:
        """The folder of each entry, by its name, in the order of the names. There is one entry a micro-batch."""
        done = state.table_dir(self.folder, "done")
        if not state.exists(self.spark, done):
            return {}
        rows = self.spark.read.schema("name string, folder string").parquet(done).collect()
        return {r["name"]: r["folder"] for r in sorted(rows)}

    def add(self, name: str, frames: dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]]) -> None:
        """Write ``frames`` as the tables of entry ``name``, which must be new.

        A frame can be a function of the entry's tables written before it.
        """
        folder = state.table_dir(self.folder, uuid.uuid4().hex)
        written = {}
        for table, df in frames.items():
            df = df if isinstance(df, DataFrame) else df(written)
            df.write.parquet(f"{folder}/{table}")
            written[table] = self.spark.read.schema(df.schema).parquet(f"{folder}/{table}")
        mark = self.spark.createDataFrame([(name, folder)], "name string, folder string").coalesce(1)
        mark.write.mode("append").parquet(state.table_dir(self.folder, "done"))

    def table(self, name: str, schema: T.StructType | str) -> DataFrame:
        """Table ``name`` of all entries."""
        paths = [f"{folder}/{name}" for folder in self.entries().values()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
