"""Readers for the input tables.

Each input is read with its declared schema, never inferred, so a changed
extract fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingspan import schemas


class Source(str):
    """A source folder some of whose tables come from elsewhere, such as a database or CSV files.

    Every batch job takes it in place of a folder's path::

        Source("/data/fleet", aircraftutilization=jdbc.read_utilization(spark, url))

    Columns are found by name and cast to the declared types. The path also
    names the place of the job's outputs, so other data need another path; the
    folder need not exist if all tables that a job reads are given.
    """

    tables: dict[str, DataFrame]

    def __new__(cls, folder: str, **tables: DataFrame) -> "Source":
        unknown = sorted(tables.keys() - schemas.TABLE_SCHEMAS.keys())
        if unknown:
            raise ValueError(f"unknown tables {', '.join(unknown)}; known are {', '.join(schemas.TABLE_SCHEMAS)}")
        source = super().__new__(cls, folder)
        source.tables = {**given_tables(folder), **tables}
        return source


def given_tables(source_dir: str) -> dict[str, DataFrame]:
    """The tables that do not come from the folder itself."""
    return source_dir.tables if isinstance(source_dir, Source) else {}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read input table ``name``: the one that a ``Source`` was given, or ``<source_dir>/<name>.parquet``."""
    schema = schemas.TABLE_SCHEMAS[name]
    given = given_tables(source_dir).get(name)
    if given is not None:
        return given.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def sensor_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sensor_files")


def utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "aircraftutilization")


def maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "maintenanceevents")


def sensor_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sensordata_archive")


def read_flight_csv_folder(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Read a folder of raw flight sensor files as ``(file_name, content, received_at)``.

    Each file becomes one row holding its whole text, so the rows have the
    same shape as the ``sensor_files`` extract and go through the same
    parsing. Files are small (one flight each); ``wholetext`` keeps a file's
    lines together so line numbers stay exact. ``received_at`` is the file's
    modification time.
    """
    return flight_files(spark, [path], glob)


def flight_files(spark: SparkSession, paths: list[str], glob: str | None = None) -> DataFrame:
    """What ``read_flight_csv_folder`` returns, for the given files and folders."""
    reader = spark.read.format("text").schema("value string").option("wholetext", True)
    return (reader.option("pathGlobFilter", glob) if glob else reader).load(paths).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
    )


@contextmanager
def small_files(spark: SparkSession) -> Iterator[None]:
    """Let a task read up to about two thousand flight files.

    Spark plans 4 MB for opening a file, which gives a task about thirty files
    of a few KB, and then starting tasks takes longer than reading.
    """
    name = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "64k")
    try:
        yield
    finally:
        spark.conf.set(name, before)
