"""Partition-scoped merges into stored tables, shared by the streaming and incremental jobs.

Every stored table is Parquet, and a merge rewrites only the days a batch
touches, computed from the rows already stored for those days plus the batch.
Each day has two slots. A merge fills the one that readers do not use and then
switches the day to it with a single small file, so a run can stop at any point
and every stored row is still there. A merge is a pure function of the stored
rows and the batch: replaying a batch after a stop gives the same rows, without
duplicates or losses. The slots also bound the space, to two copies of a day.

The new rows are checkpointed (reliably, under ``spark.checkpoint.dir``) before
they are written, so a table is never read and replaced in the same plan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def exists(spark: SparkSession, path: str) -> bool:
    """True when something has been written at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _slots(spark: SparkSession, path: str) -> tuple[dict[str, int], int]:
    """The slot in use of each stored day, and the number of the last merge. There is one entry a calendar day."""
    switches = f"{path}/switches"
    if not exists(spark, switches):
        return {}, 0
    rows = (spark.read.schema("day string, slot int, merge long").parquet(switches)
            .groupBy("day").agg(F.max(F.struct("merge", "slot")).alias("last")).select("day", "last.*").collect())
    return {r["day"]: r["slot"] for r in rows}, max((r["merge"] for r in rows), default=0)


def _day_name(day_col: str) -> Column:
    return F.coalesce(F.col(day_col).cast("string"), F.lit("none"))


def _in_slot(slots: dict[str, int], slot: int, day_col: str) -> Column:
    return _day_name(day_col).isin([day for day, used in slots.items() if used == slot])


def read_days(spark: SparkSession, path: str, schema: T.StructType, day_col: str,
              days: DataFrame | None) -> DataFrame:
    """Stored rows of the given days (all rows when ``days`` is None); empty if none stored.

    ``days`` holds one column named ``day_col``; its rows are the days one
    batch touches, bounded by the calendar span of the batch, so it is
    broadcast to prune the stored table by partition.
    """
    slots, _ = _slots(spark, path)
    if not slots:
        return spark.createDataFrame([], schema)
    key = [f.name for f in schema.fields if f.name != day_col][0]
    in_use = F.lit(False)
    for slot in (0, 1):
        in_use = in_use | (F.col("_slot") == slot) & _in_slot(slots, slot, day_col)
    stored = (spark.read.schema(T.StructType([*schema.fields, T.StructField("_slot", T.IntegerType())])).parquet(f"{path}/rows")
              .where(in_use & F.col(key).isNotNull()).select(*schema.fieldNames()))
    if days is None:
        return stored
    return stored.join(F.broadcast(days.distinct()), day_col, "left_semi")


def overwrite_days(df: DataFrame, path: str, day_col: str, days: DataFrame) -> None:
    """Replace the rows of ``days`` with those of ``df``, all at once.

    Dynamic overwrite only replaces partitions that receive rows, so each
    touched day also gets one marker row (every other column null) that
    readers skip; a day whose rows all went away is emptied instead of being
    left with stale rows. Rows are brought together by day first: written from
    where they are, every task would add a small file to every day.
    """
    slots, merge = _slots(df.sparkSession, path)
    free = F.when(_in_slot(slots, 0, day_col), 1).otherwise(0)
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields
              if f.name != day_col]
    touched = days.select(day_col).distinct()
    full = df.unionByName(touched.select(*others, day_col)).withColumn("_slot", free)
    (full.hint("rebalance", day_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_slot", day_col).parquet(f"{path}/rows"))
    switch = touched.select(_day_name(day_col).alias("day"), free.alias("slot"), F.lit(merge + 1).cast("long").alias("merge"))
    switch.coalesce(1).write.mode("append").parquet(f"{path}/switches")  # one file, so it counts as a whole or not at all


def settle(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably so it no longer depends on the tables it was read from."""
    return df.checkpoint(eager=True)


def stream_table(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files arriving in ``folder``.

    ``glob`` names the files of one table, or the folder that holds its part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{glob}" if glob else folder)


def run_stream(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Feed every available micro-batch to ``handler(batch_df, batch_id)`` and stop.

    The ``availableNow`` trigger processes everything that has arrived, in
    micro-batches, then ends; progress lives in ``checkpoint``, so the next
    run (or a restart after a crash) continues where the last committed batch
    ended.
    """
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {name} failed: {error}")


def table_dir(state_dir: str, name: str) -> str:
    return os.path.join(state_dir, name) if "://" not in state_dir else f"{state_dir}/{name}"
