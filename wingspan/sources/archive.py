"""The stored daily sensor means.

The store keeps the positional layout of the original machine-written store:
``_1`` is the key struct (registration, day as ``yyyy-MM-dd`` text) and ``_2``
the mean; stores written here add ``_3``, the reading count. Readers return
flat typed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingspan import schemas

AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def flatten(stored: DataFrame) -> DataFrame:
    """Flat ``aircraft_id, flight_date, sensor_avg`` (and ``n_readings`` when stored).

    A day text that is not a valid ``yyyy-MM-dd`` date raises (ANSI
    ``to_date``), so a damaged store is never read silently.
    """
    cols = [
        F.col("_1._1").alias("aircraft_id"),
        F.to_date(F.col("_1._2"), "yyyy-MM-dd").alias("flight_date"),
        F.col("_2").alias("sensor_avg"),
    ]
    if "_3" in stored.columns:
        cols.append(F.col("_3").alias("n_readings"))
    return stored.select(*cols)


def nest(means: DataFrame) -> DataFrame:
    """The positional layout of flat daily means."""
    return means.select(
        F.struct(F.col("aircraft_id").alias("_1"),
                 F.date_format("flight_date", "yyyy-MM-dd").alias("_2")).alias("_1"),
        F.col("sensor_avg").alias("_2"),
        F.col("n_readings").cast("long").alias("_3"),
    )


def write_store(means: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write daily means in the nested layout, replacing any earlier store.

    ``fmt`` is ``parquet`` or ``avro``; Avro uses the built-in file format
    class when the short name is not registered.
    """
    nested = nest(means)
    if fmt == "avro":
        last = None
        for name in AVRO_FORMATS:
            try:
                nested.write.mode("overwrite").format(name).save(path)
                return
            except Exception as err:  # the short name is missing without the avro package
                last = err
        raise last
    nested.write.mode("overwrite").parquet(path)


def read_store(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a store written by ``write_store`` (or the original archive) as flat columns."""
    if fmt == "avro":
        last = None
        for name in AVRO_FORMATS:
            try:
                return flatten(spark.read.format(name).load(path))
            except Exception as err:
                last = err
        raise last
    return flatten(spark.read.parquet(path))


def read_archive(archive: DataFrame) -> DataFrame:
    """The purged-period archive table as flat typed columns."""
    return flatten(archive.select(*[F.col(f.name) for f in schemas.SENSOR_ARCHIVE.fields]))
