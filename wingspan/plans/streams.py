"""Streaming and incremental jobs over a source folder.

Each job reads its input tables as streams of arriving Parquet files, merges
every micro-batch into stored state (see ``wingspan.streaming``) and returns
the resulting table. Run over a folder whose tables keep receiving new files,
each call processes what arrived since the last call; over a fixed folder the
first call processes everything. State and checkpoints live below the
folder's workspace, in a directory named after the code that wrote it, so a
changed job never resumes from a state it did not write.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from wingspan import schemas
from wingspan.plans.common import Inputs, code_tag
from wingspan.plans.matrix import DEFAULT_FROM_DATE
from wingspan.settings import ForecastParams, workspace
from wingspan.sources.tables import given_tables
from wingspan.streaming import deliveries as SD
from wingspan.streaming import matrix as SM
from wingspan.streaming import sensor_files as SF
from wingspan.streaming import state
from wingspan.streaming import tables as ST


def state_dir(spark: SparkSession, source_dir: str, job: str, *parameters) -> str:
    """Where a job keeps its state; runs with other parameters never share it."""
    tag = hashlib.sha1(repr(parameters).encode()).hexdigest()[:10]
    return workspace(spark, source_dir, job, f"state-{code_tag()}-{tag}")


def table_stream(spark: SparkSession, folder: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of input ``table`` arriving in ``folder``.

    A table is one Parquet file, several whose names begin with the table's
    name, or a folder of part files. A table that is not there is an error, and
    so is one given as a DataFrame, whose arrivals cannot be followed.
    """
    if table in given_tables(folder):
        raise ValueError(f"table {table} is given as a DataFrame; a stream needs it as files in {folder}")
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{table}*.parquet")
    if not found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found):
        raise FileNotFoundError(f"no table {table} in {folder}")
    return state.stream_table(spark, folder, schemas.TABLE_SCHEMAS[table], f"{table}*.parquet",
                              max_files_per_trigger)


def utilization_merge(spark: SparkSession, source_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert arriving utilization loads into the current table (latest load per aircraft-day)."""
    base = state_dir(spark, source_dir, "utilization_merge")
    path = state.table_dir(base, "current")
    source = table_stream(spark, source_dir, "aircraftutilization", max_files_per_trigger)
    state.run_stream(source, lambda b, i: ST.merge_utilization(spark, b, path),
                     state.table_dir(base, "checkpoint"), "utilization_merge")
    return ST.read_utilization(spark, path)


def maintenance_events_dedup(spark: SparkSession, source_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge arriving maintenance rows into a table with one row per event id."""
    base = state_dir(spark, source_dir, "maintenance_events_dedup")
    path = state.table_dir(base, "events")
    source = table_stream(spark, source_dir, "maintenanceevents", max_files_per_trigger)
    state.run_stream(source, lambda b, i: ST.merge_events(spark, b, path),
                     state.table_dir(base, "checkpoint"), "maintenance_events_dedup")
    return ST.read_events(spark, path)


def _files(spark: SparkSession, source_dir: str, job: str, max_files_per_trigger=None,
           max_delay_days=None, keep_readings=False) -> SF.FileState:
    base = state_dir(spark, source_dir, job, max_delay_days)
    table_stream(spark, source_dir, "sensor_files")
    return SF.stream_files(spark, source_dir, base, "sensor_files*.parquet",
                           max_files_per_trigger, max_delay_days, keep_readings)


def sensor_means_incremental(spark: SparkSession, source_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the daily means current over the files received so far."""
    return _files(spark, source_dir, "sensor_means_incremental", max_files_per_trigger).means()


def sensor_stream_readings(spark: SparkSession, source_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream arriving files into a readings table (quarantine kept beside it)."""
    return _files(spark, source_dir, "sensor_stream_readings", max_files_per_trigger, keep_readings=True).readings()


def sensor_stream_daily_means(spark: SparkSession, source_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily means updated as files stream in, late and re-delivered ones included."""
    return _files(spark, source_dir, "sensor_stream_daily_means", max_files_per_trigger).means()


def sensor_stream_late_cutoff(spark: SparkSession, source_dir: str, max_days: int = 2,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily means from on-time copies only; later copies go to a side table."""
    return _files(spark, source_dir, "sensor_stream_late_cutoff", max_files_per_trigger,
                  max_days).means()


def sensor_stream_readings_batches(spark: SparkSession, source_dir: str,
                                   deliveries: tuple[str, ...] = schemas.DELIVERIES) -> DataFrame:
    """Readings of files that come in several deliveries, with the number of the one that brought the copy that counts.

    A delivery can repeat, complete or correct files of earlier ones, or bring
    an old copy late. Only a copy received later than the held one replaces it.
    """
    streams = [table_stream(spark, source_dir, name) for name in deliveries]
    return SD.stream_deliveries(spark, streams, state_dir(spark, source_dir, "sensor_stream_readings_batches", deliveries)).readings()


def sensor_means_from_folder(spark: SparkSession, source_dir: str, folder: str) -> DataFrame:
    """Daily means of the raw flight files in ``folder``, brought up to date with files added or replaced since the last run."""
    return SD.FolderMeans(spark, folder, state_dir(spark, source_dir, "sensor_means_from_folder", folder)).update()


def maintenance_stream_labels(spark: SparkSession, source_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Seven-day labels of utilized days, updated as maintenance reports stream in."""
    inp = Inputs(spark, source_dir)
    base = state_dir(spark, source_dir, "maintenance_stream_labels")
    labels = ST.LabelState(spark, inp.util_days, state.table_dir(base, "tables"), inp.params)
    labels.initialise()
    source = table_stream(spark, source_dir, "maintenanceevents", max_files_per_trigger)
    state.run_stream(source, lambda b, i: labels.merge(b), state.table_dir(base, "checkpoint"),
                     "maintenance_stream_labels")
    return labels.labels()


def training_matrix_incremental(spark: SparkSession, source_dir: str,
                                max_files_per_trigger: int | None = None,
                                params: ForecastParams = ForecastParams()) -> DataFrame:
    """Keep the stored training matrix current as all three inputs arrive."""
    base = state_dir(spark, source_dir, "training_matrix_incremental", params)
    st = SM.MatrixState(spark, state.table_dir(base, "tables"), params)
    SM.run_arrivals(
        st,
        table_stream(spark, source_dir, "aircraftutilization", max_files_per_trigger),
        table_stream(spark, source_dir, "maintenanceevents", max_files_per_trigger),
        table_stream(spark, source_dir, "sensor_files", max_files_per_trigger),
        state.table_dir(base, "checkpoint"))
    return st.matrix()


def streaming_scoring(spark: SparkSession, source_dir: str, from_date: str = DEFAULT_FROM_DATE,
                      model_path: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Score utilization rows as they and their sensor means arrive, with the saved model.

    Without ``model_path`` the model last saved for the folder is used; one is
    trained only if none was ever saved. A new model scores all rows again.
    """
    if model_path is None:
        from wingspan.plans.model import saved_model
        model_path = saved_model(Inputs(spark, source_dir))[2]
    base = state_dir(spark, source_dir, "streaming_scoring", from_date, model_path)
    st = SM.ScoringState(spark, state.table_dir(base, "tables"), model_path, from_date)
    SM.run_arrivals(
        st,
        table_stream(spark, source_dir, "aircraftutilization", max_files_per_trigger),
        None,
        table_stream(spark, source_dir, "sensor_files", max_files_per_trigger),
        state.table_dir(base, "checkpoint"))
    return st.predictions()
