"""Keeping a forecasting model fit for use: calibrated probabilities, replacement and drift."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingspan import schemas
from wingspan.functions import columns as C
from wingspan.ml import pipeline as P
from wingspan.operators import drift as D
from wingspan.operators import matrix as X
from wingspan.operators import sampling
from wingspan.plans.common import Inputs, path_exists, write_table
from wingspan.plans.model import current_split, saved_model

CALIBRATION_SHARE = 0.25


def save_as_latest(inp: Inputs, job: str, model: PipelineModel) -> None:
    """Save ``model`` in a new folder of ``job``, then name it as the job's latest, so that a stop leaves the old one in use."""
    path = inp.out(job, "models", uuid.uuid4().hex)
    model.write().save(path)
    write_table(inp.spark.createDataFrame([(path,)], "path string"), inp.out(job, "latest"))


def latest(inp: Inputs, job: str) -> PipelineModel:
    """The model that ``job`` (``model_calibrated`` or ``model_retrain``) saved last."""
    return PipelineModel.load(inp.spark.read.parquet(inp.out(job, "latest")).first()["path"])


def model_calibrated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turn the tree's scores into probabilities that match how often events happen.

    Balancing leaves out most days without an event, so the tree's own
    estimates are far too high to plan with. A quarter of the train rows is
    kept from balancing and tree, and shows how often days of each score are
    followed by an event. Tree and calibration are saved as one model. Returns
    for each score among the test rows its probability and the observed rate.
    """
    inp = Inputs(spark, source_dir)
    prep = current_split(inp)
    draw = C.unit_draw("calibration", "aircraft_id", "flight_date", "_sample_draw")
    balanced, _ = sampling.balance(prep.train.where(draw >= CALIBRATION_SHARE), params=inp.params)
    tree = P.fit_model(prep.indexers, balanced, inp.params)
    model = P.calibrated(tree, prep.train.where(draw < CALIBRATION_SHARE).select(*schemas.MATRIX_COLUMNS))
    save_as_latest(inp, "model_calibrated", model)
    positives = F.count_if(F.col("label") == 1)
    report = (P.probabilities(model, prep.test.select(*schemas.MATRIX_COLUMNS)).groupBy("score", "probability")
              .agg(F.count(F.lit(1)).alias("rows"), positives.alias("positives"))
              .withColumn("observed_rate", F.col("positives") / F.col("rows")))
    return write_table(report, inp.out("model_calibrated", "report"))


def model_retrain(spark: SparkSession, source_dir: str, eval_from: str = "2024-12-01", current: PipelineModel | None = None,
                  current_until: str = "2024-06-24") -> DataFrame:
    """Train a candidate on the latest labelled days and keep it only if it forecasts the newest days better.

    The candidate learns from days at least a horizon before ``eval_from``, so
    no label looks into the test days. Without a ``current`` model, one fitted
    on the days up to ``current_until`` takes its place. The better model is
    saved under this job's name; the one that scoring jobs use stays.
    """
    inp = Inputs(spark, source_dir)
    rows, start = current_split(inp).split, F.lit(eval_from).cast("date")
    test = rows.where(F.col("flight_date") >= start).select(*schemas.MATRIX_COLUMNS)

    def fitted(train: DataFrame) -> tuple[PipelineModel, int]:
        balanced, _ = sampling.balance(train, params=inp.params)
        return P.fit_model(P.fit_indexers(train, inp.params), balanced, inp.params), train.count()

    models = {"current": (current, None) if current else fitted(rows.where(F.col("flight_date") <= F.lit(current_until).cast("date"))),
              "candidate": fitted(rows.where(F.col("flight_date") <= F.date_sub(start, inp.params.horizon_days)))}
    found = {}
    for name, (model, _) in models.items():
        # A model trained on one class alone does not know the other label, so it scores rows without labels.
        scored = P.predict(model, test.withColumnRenamed("label", "truth")).withColumnRenamed("truth", "label")
        found[name] = P.metrics(scored).first()
    before, after = (found[name]["accuracy"] for name in ("current", "candidate"))
    chosen = "candidate" if before is not None and after > before else "current"
    save_as_latest(inp, "model_retrain", models[chosen][0])
    report = [(name, models[name][1], m["tp"] + m["fp"] + m["tn"] + m["fn"], m["tp"] + m["fn"], m["accuracy"], m["recall_0"],
               m["recall_1"], m["tp"], m["fp"], m["tn"], m["fn"], name == chosen) for name, m in found.items()]
    return spark.createDataFrame(report, (
        "model string, train_rows long, test_rows long, test_positives long, accuracy double, recall_0 double, "
        "recall_1 double, tp long, fp long, tn long, fn long, chosen boolean"))


def scoring_drift_report(spark: SparkSession, source_dir: str, from_date: str = "2016-09-07") -> DataFrame:
    """Tell for each month and feature how far the scored days have moved from what the model in use was trained on.

    The training distribution is counted once from the rows stored with the
    model and kept in its folder, so rows that arrive later do not change it.
    """
    inp = Inputs(spark, source_dir)
    _, prep, path = saved_model(inp)
    counts = f"{path.rsplit('/', 1)[0]}/value_counts"
    if not path_exists(spark, f"{counts}/_SUCCESS"):
        write_table(D.value_counts(prep.split, inp.params.features), counts)
    scored = X.scoring_matrix(inp.kpis, inp.means, from_date).withColumn("month", F.trunc("flight_date", "month"))
    monthly = write_table(D.value_counts(scored, inp.params.features, "month"), inp.out("scoring_drift_report", "counts"))
    return D.drift(monthly, spark.read.parquet(counts))
