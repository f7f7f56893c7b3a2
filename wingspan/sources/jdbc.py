"""Reading the utilization and maintenance tables from a database over JDBC.

Connection details come from the caller; nothing is hard-coded. Large tables
are read in parallel by splitting a numeric or date column into ranges.
Filters and projections applied afterwards are pushed into the database
query by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read ``table`` from ``url``; with ``partition_column`` set, read ranges in parallel."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("partitioned reads need lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", num_partitions))
    return reader.load()


def read_utilization(spark: SparkSession, url: str, properties: dict | None = None,
                     table: str = "aircraftutilization", **partitioning) -> DataFrame:
    """The daily utilization extract, in the column layout of ``schemas.AIRCRAFT_UTILIZATION``."""
    return read_jdbc(spark, url, table, properties, **partitioning)


def read_maintenance(spark: SparkSession, url: str, properties: dict | None = None,
                     table: str = "maintenanceevents", **partitioning) -> DataFrame:
    """The maintenance log, in the column layout of ``schemas.MAINTENANCE_EVENTS``."""
    return read_jdbc(spark, url, table, properties, **partitioning)
