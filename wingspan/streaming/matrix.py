"""Keeping the training matrix and the predictions current as inputs keep arriving.

Three inputs arrive independently: utilization rows (by ``loaded_at``),
maintenance reports (by ``reported_at``) and flight files (by
``received_at``). Each arrival updates its own stored state and then
recomputes the matrix (or prediction) partitions of exactly the days it can
change:

* a utilization row changes its own day;
* a qualifying event changes the labels of its day and the ``horizon - 1``
  days before it, however late it was reported;
* a flight file changes the sensor mean of its flight day.

A day's partition is recomputed from the stored states after every change
that reaches it, so once every input has been processed the stored matrix
equals a full rebuild over everything that arrived. Utilization rows are kept
with the id of the micro-batch that brought them, and a replayed batch first
drops its own earlier rows, so a run stopped midway and started again neither
duplicates nor loses rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wingspan import schemas
from wingspan.ml import pipeline as P
from wingspan.operators import maintenance as M
from wingspan.operators import matrix as X
from wingspan.operators import utilization as U
from wingspan.settings import ForecastParams
from wingspan.streaming import state
from wingspan.streaming.sensor_files import MEANS, FileState
from wingspan.streaming.tables import QUALIFYING

UTIL_STORED = T.StructType(
    [f for f in schemas.AIRCRAFT_UTILIZATION.fields if f.name != "timeid"]
    + [T.StructField("_batch", T.LongType()), T.StructField("timeid", T.DateType())])
MATRIX = T.StructType([
    T.StructField("aircraft_id", T.StringType()),
    T.StructField("flight_hours", T.DoubleType()),
    T.StructField("flight_cycles", T.IntegerType()),
    T.StructField("delayed_minutes", T.IntegerType()),
    T.StructField("sensor_avg", T.DoubleType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("flight_date", T.DateType()),
])
PREDICTIONS = T.StructType([
    T.StructField("aircraft_id", T.StringType()),
    T.StructField("flight_hours", T.DoubleType()),
    T.StructField("flight_cycles", T.IntegerType()),
    T.StructField("delayed_minutes", T.IntegerType()),
    T.StructField("sensor_avg", T.DoubleType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("flight_date", T.DateType()),
])


class ArrivalState:
    """Stored utilization rows, qualifying events and flight-file state below ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str,
                 params: ForecastParams = ForecastParams()):
        self.spark = spark
        self.dir = state_dir
        self.params = params
        self.files = FileState(spark, state.table_dir(state_dir, "files"), keep_readings=False)

    def path(self, name: str) -> str:
        return state.table_dir(self.dir, name)

    def add_utilization(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store arrived utilization rows; returns the days they touch."""
        rows = batch.select(*schemas.AIRCRAFT_UTILIZATION.fieldNames(),
                            F.lit(batch_id).cast("long").alias("_batch"))
        days = state.settle(rows.select("timeid").distinct())
        stored = state.read_days(self.spark, self.path("utilization"), UTIL_STORED, "timeid", days)
        merged = stored.where(F.col("_batch") != batch_id).unionByName(
            rows.select(*UTIL_STORED.fieldNames()))
        state.overwrite_days(state.settle(merged), self.path("utilization"), "timeid", days)
        return days.select(F.col("timeid").alias("flight_date"))

    def add_events(self, batch: DataFrame) -> DataFrame:
        """Store arrived qualifying events; returns the days whose labels they can change."""
        h = self.params.horizon_days
        new = M.qualifying(batch, self.params).select(*QUALIFYING.fieldNames())
        event_days = state.settle(new.select("event_date").distinct())
        stored = state.read_days(self.spark, self.path("qualifying"), QUALIFYING, "event_date",
                                 event_days)
        events = state.settle(stored.unionByName(new).dropDuplicates(["maintenanceid"]))
        state.overwrite_days(events, self.path("qualifying"), "event_date", event_days)
        return state.settle(event_days.select(F.explode(F.sequence(
            F.date_sub("event_date", h - 1), F.col("event_date"))).alias("flight_date")).distinct())

    def add_files(self, batch: DataFrame) -> DataFrame:
        return self.files.merge(batch)

    def utilization(self, days: DataFrame | None) -> DataFrame:
        return state.read_days(self.spark, self.path("utilization"), UTIL_STORED, "timeid",
                               None if days is None else
                               days.select(F.col("flight_date").alias("timeid"))).select(
            *schemas.AIRCRAFT_UTILIZATION.fieldNames())

    def events_near(self, days: DataFrame) -> DataFrame:
        h = self.params.horizon_days
        reach = days.select(F.explode(F.sequence(
            F.col("flight_date"), F.date_add("flight_date", h - 1))).alias("event_date")).distinct()
        return state.read_days(self.spark, self.path("qualifying"), QUALIFYING, "event_date", reach)

    def means(self, days: DataFrame) -> DataFrame:
        return state.read_days(self.spark, self.files.path("means"),
                               MEANS, "flight_date", days).select(
            "aircraft_id", "flight_date", "sensor_avg", "n_readings")

    def matrix_rows(self, days: DataFrame) -> DataFrame:
        """The training matrix rows of ``days`` from the stored states."""
        kpis = U.kpis(self.utilization(days))
        return X.training_matrix(kpis, self.means(days), self.events_near(days), self.params)


class MatrixState(ArrivalState):
    """The stored training matrix, refreshed for the days each arrival touches."""

    def refresh(self, days: DataFrame) -> None:
        rows = self.matrix_rows(days).select(*MATRIX.fieldNames())
        state.overwrite_days(state.settle(rows), self.path("matrix"), "flight_date", days)

    def matrix(self) -> DataFrame:
        return state.read_days(self.spark, self.path("matrix"), MATRIX, "flight_date", None).select(
            *schemas.MATRIX_COLUMNS)


class ScoringState(ArrivalState):
    """Predictions of utilization rows from ``from_date`` on, refreshed as rows and means arrive.

    The model is loaded once when the state is created and reused for every
    micro-batch.
    """

    def __init__(self, spark: SparkSession, state_dir: str, model_path: str, from_date: str,
                 params: ForecastParams = ForecastParams()):
        super().__init__(spark, state_dir, params)
        self.model = PipelineModel.load(model_path)
        self.from_date = from_date

    def refresh(self, days: DataFrame) -> None:
        days = state.settle(days.where(F.col("flight_date") >= F.lit(self.from_date).cast("date")))
        kpis = U.kpis(self.utilization(days))
        rows = X.scoring_matrix(kpis, self.means(days), self.from_date)
        preds = P.predict(self.model, rows).select(*PREDICTIONS.fieldNames())
        state.overwrite_days(state.settle(preds), self.path("predictions"), "flight_date", days)

    def predictions(self) -> DataFrame:
        return state.read_days(self.spark, self.path("predictions"), PREDICTIONS, "flight_date",
                               None).select(*schemas.SCORING_COLUMNS, "prediction")


def run_arrivals(st: ArrivalState, util_source: DataFrame | None, event_source: DataFrame | None,
                 file_source: DataFrame | None, checkpoint_dir: str) -> None:
    """Process every arrived input once, refreshing the days each batch touches.

    Each input is its own streaming query with its own checkpoint; they run
    one after the other with the ``availableNow`` trigger, so no two batches
    rewrite the same partitions at the same time.
    """
    def on_util(batch, batch_id):
        st.refresh(st.add_utilization(batch, batch_id))

    def on_events(batch, batch_id):
        st.refresh(st.add_events(batch))

    def on_files(batch, batch_id):
        st.refresh(st.add_files(batch))

    for name, source, handler in (("utilization", util_source, on_util),
                                  ("maintenance", event_source, on_events),
                                  ("sensor_files", file_source, on_files)):
        if source is not None:
            state.run_stream(source, handler, state.table_dir(checkpoint_dir, name), name)
