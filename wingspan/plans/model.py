"""Training, evaluation, scoring and model studies.

The training matrix is always read from its stored table, the split and the
balanced set are stored once per run, and every model study reuses them, so
each fit starts from a short lineage and no study depends on redrawing.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wingspan import schemas
from wingspan.functions import columns as C
from wingspan.ml import pipeline as P
from wingspan.operators import labels as L
from wingspan.operators import matrix as X
from wingspan.operators import sampling
from wingspan.operators import sensor_files as S
from wingspan.operators.file_sums import file_sums
from wingspan.plans.common import Inputs, code_tag, path_exists, write_table
from wingspan.plans.matrix import DEFAULT_FROM_DATE, build_matrix
from wingspan.settings import ForecastParams
from wingspan.sources import archive

METRIC_COLUMNS = ["accuracy", "test_error", "weighted_recall", "recall_0", "recall_1",
                  "tp", "fp", "tn", "fn"]


@dataclass
class Prepared:
    """A stored matrix with its split, the balanced training rows and the fitted indexers."""
    split: DataFrame
    train: DataFrame
    test: DataFrame
    balanced: DataFrame
    fraction: float
    indexers: P.FittedIndexers
    train_rows: int
    test_rows: int


def prepare(matrix: DataFrame, out_dir: str, params: ForecastParams, assign=sampling.assign_split) -> Prepared:
    """Split 70/30 by key hash, store the split, balance the train side, fit the indexers."""
    split = write_table(assign(matrix, params), f"{out_dir}/split")
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    counts = split.agg(F.count_if(F.col("split") == "train").alias("train"),
                       F.count_if(F.col("split") == "test").alias("test")).first()
    balanced, fraction = sampling.balance(train, params=params)
    balanced = write_table(balanced, f"{out_dir}/balanced")
    indexers = P.fit_indexers(split, params)
    return Prepared(split, train, test, balanced, fraction, indexers,
                    counts["train"], counts["test"])


def evaluate(model: PipelineModel, prep: Prepared) -> DataFrame:
    """Test-split metrics plus the split sizes, as one row."""
    preds = P.predict(model, prep.test)
    return P.metrics(preds).select(
        *METRIC_COLUMNS,
        F.lit(prep.train_rows).cast("long").alias("train_rows"),
        F.lit(prep.test_rows).cast("long").alias("test_rows"))


def train_evaluate(inp: Inputs, matrix: DataFrame, out_dir: str,
                   params: ForecastParams | None = None, assign=sampling.assign_split
                   ) -> tuple[DataFrame, PipelineModel, Prepared]:
    """Split, balance, fit, evaluate; save the whole model, the metrics and the class counts."""
    params = params or inp.params
    prep = prepare(matrix, out_dir, params, assign)
    write_table(sampling.class_counts(prep.balanced), f"{out_dir}/balanced_counts")
    model = P.fit_model(prep.indexers, prep.balanced, params)
    model.write().overwrite().save(f"{out_dir}/model")
    metrics = write_table(evaluate(model, prep), f"{out_dir}/metrics")
    return metrics, model, prep


def models_dir(inp: Inputs) -> str:
    """Where the models of this folder and these parameters are saved, one subfolder each."""
    return inp.out("models", hashlib.sha1(repr(inp.params).encode()).hexdigest()[:10])


def train_and_save(inp: Inputs) -> DataFrame:
    """Train a model in a folder of its own, then name it as the latest; returns its metrics.

    Scoring jobs that run meanwhile keep the model that they have opened.
    """
    name = uuid.uuid4().hex
    out = f"{models_dir(inp)}/{name}"
    means = S.daily_means(file_sums(inp.files))
    metrics, _, _ = train_evaluate(inp, build_matrix(inp, f"{out}/build", means=means, exports=False), out)
    write_table(inp.spark.createDataFrame([(name,)], "name string"), f"{models_dir(inp)}/latest")
    return metrics


def model_train_evaluate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split, balance, fit and evaluate; save the whole model where scoring jobs find it."""
    return train_and_save(Inputs(spark, source_dir))


def saved_model(inp: Inputs) -> tuple[PipelineModel, Prepared, str]:
    """The model saved last, its stored split and balanced set, and the model's path.

    New data does not replace a model; only training does. One is trained here
    only if none was ever saved.
    """
    latest = f"{models_dir(inp)}/latest"
    if not path_exists(inp.spark, f"{latest}/_SUCCESS"):
        train_and_save(inp)
    spark = inp.spark
    out = f"{models_dir(inp)}/{spark.read.parquet(latest).first()['name']}"
    model = PipelineModel.load(f"{out}/model")
    split = spark.read.parquet(f"{out}/split")
    sizes = spark.read.parquet(f"{out}/metrics").select("train_rows", "test_rows").first()
    indexers = P.FittedIndexers(model.stages[0], model.stages[1], model.stages[2])
    prep = Prepared(split, split.where(F.col("split") == "train"),
                    split.where(F.col("split") == "test"),
                    spark.read.parquet(f"{out}/balanced"), float("nan"), indexers,
                    sizes["train_rows"], sizes["test_rows"])
    return model, prep, f"{out}/model"


def trained(inp: Inputs) -> tuple[PipelineModel, Prepared]:
    """The saved model with its stored split."""
    model, prep, _ = saved_model(inp)
    return model, prep


def current_split(inp: Inputs) -> Prepared:
    """The split and balanced set of the tables as they are now, stored until a table changes.

    Studies share them. They are no part of a saved model, which keeps the rows that it was trained on.
    """
    spark = inp.spark
    mark = hashlib.sha1(repr((inp.params, code_tag(), inp.mark())).encode()).hexdigest()[:16]
    stored = inp.out("studies", mark)
    if not path_exists(spark, f"{stored}/_SUCCESS"):
        out = inp.out("studies", f"{mark}-{uuid.uuid4().hex}")
        prep = prepare(build_matrix(inp, out, exports=False), out, inp.params)
        write_table(spark.createDataFrame([(out, prep.train_rows, prep.test_rows)],
                                          "path string, train_rows long, test_rows long"), stored)
    found = spark.read.parquet(stored).first()
    split = spark.read.parquet(f"{found['path']}/split")
    return Prepared(split, split.where(F.col("split") == "train"), split.where(F.col("split") == "test"),
                    spark.read.parquet(f"{found['path']}/balanced"), float("nan"),
                    P.fit_indexers(split, inp.params), found["train_rows"], found["test_rows"])


def current_matrix(inp: Inputs) -> DataFrame:
    """The training matrix of the tables as they are now."""
    return current_split(inp).split.select(*schemas.MATRIX_COLUMNS)


def score(inp: Inputs, model: PipelineModel, from_date: str, means: DataFrame | None = None) -> DataFrame:
    """Predictions with probabilities from ``from_date``, with the given daily means or those of the raw files."""
    rows = X.scoring_matrix(inp.kpis, inp.means if means is None else means, from_date)
    return P.predict(model, rows)


def score_with_saved_model(inp: Inputs, model_path: str, from_date: str, out_path: str,
                           means: DataFrame | None = None) -> DataFrame:
    """Load the saved model, score from ``from_date`` and overwrite the keyed predictions."""
    model = PipelineModel.load(model_path)
    preds = score(inp, model, from_date, means).select(*schemas.SCORING_COLUMNS, "prediction")
    return write_table(preds, out_path)


def score_from_date(spark: SparkSession, source_dir: str,
                    from_date: str = DEFAULT_FROM_DATE, **sources: DataFrame) -> DataFrame:
    """Load the saved model (training it first if the tables have none) and score from a date.

    ``sources`` (``files``, ``util``, ``events``) replace tables of the folder.
    """
    inp = Inputs(spark, source_dir, **sources)
    _, _, path = saved_model(inp)
    return score_with_saved_model(inp, path, from_date, inp.out("score_from_date", "predictions"))


def score_from_stored_means(spark: SparkSession, source_dir: str, from_date: str = "2016-09-07") -> DataFrame:
    """Score with the saved model from a date, taking sensor means from the stored archive only."""
    inp = Inputs(spark, source_dir)
    return score_with_saved_model(inp, saved_model(inp)[2], from_date,
                                  inp.out("score_from_stored_means", "predictions"), archive.read_archive(inp.archive))


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    mark = [F.count(F.lit(1)), F.sum(F.xxhash64("split", *schemas.MATRIX_COLUMNS).cast("decimal(38,0)"))]
    return a.agg(*mark).first() == b.agg(*mark).first()


def holdout(inp: Inputs, name: str) -> DataFrame:
    """Keyed predictions for the test split of the tables as they are now, stored under ``name``.

    The saved model makes them if it was trained on that split; otherwise one is fitted for it and not saved.
    """
    model, prep = trained(inp)
    current = current_split(inp)
    if not same_rows(prep.split, current.split):
        model, prep = P.fit_model(current.indexers, current.balanced, inp.params), current
    preds = P.predict(model, prep.test.select(*schemas.MATRIX_COLUMNS))
    return write_table(preds, inp.out(name, "predictions"))


def model_train_by_episode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and test on sides that share no event's warning days, so that the test is honest.

    Neighbouring days before one event are much alike. Here they lie on one side. The model and its
    metrics are stored on their own, apart from the model in use. Returns every matrix row with its
    ``episode_start`` and ``split``, and the ``prediction`` for test rows.
    """
    inp = Inputs(spark, source_dir)
    matrix = current_matrix(inp).join(L.episodes(inp.qualifying, inp.params.horizon_days), schemas.KEYS, "left")
    out = inp.out("model_train_by_episode")
    _, model, prep = train_evaluate(inp, matrix, out, assign=sampling.assign_split_by_episode)
    rows = prep.split.select(*schemas.MATRIX_COLUMNS, "episode_start", "split")
    return P.predict(model, rows).select(*rows.columns, F.when(F.col("split") == "test", F.col("prediction")).alias("prediction"))


def holdout_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed predictions of the trained model on the held-out split, with the true label."""
    return holdout(Inputs(spark, source_dir), "holdout_predictions")


def per_aircraft_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out accuracy and recall of positives per aircraft, to find aircraft served badly."""
    preds = holdout(Inputs(spark, source_dir), "per_aircraft_accuracy")
    correct = F.col("prediction") == F.col("label")
    out = preds.groupBy("aircraft_id").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(correct).alias("correct"),
        F.count_if(correct & (F.col("label") == 1)).alias("_hit"))
    return out.select(
        "aircraft_id", "test_rows", "positives", "correct",
        (F.col("correct") / F.col("test_rows")).alias("accuracy"),
        F.when(F.col("positives") > 0, F.col("_hit") / F.col("positives")).alias("recall_1"))


def model_with_sensor_feature(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same split, balancing and tree with the daily sensor mean as a fourth feature."""
    inp = Inputs(spark, source_dir)
    params = inp.params.with_features(list(inp.params.features) + ["sensor_avg"])
    out = inp.out("model_with_sensor_feature")
    metrics, _, _ = train_evaluate(inp, current_matrix(inp), out, params)
    return metrics.select(F.array(*[F.lit(f) for f in params.features]).alias("features"),
                          *metrics.columns)


def feature_importances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each feature's share of the saved tree's impurity decrease."""
    inp = Inputs(spark, source_dir)
    model, _ = trained(inp)
    rows = P.importances(model, inp.params.features)
    return spark.createDataFrame(rows, "feature string, importance double")


def tree_depth_sweep(spark: SparkSession, source_dir: str, depths=range(1, 11)) -> DataFrame:
    """Test metrics of trees of each depth fitted on one shared balanced split."""
    inp = Inputs(spark, source_dir)
    prep = current_split(inp)
    parts = []
    for depth in depths:
        model = P.fit_model(prep.indexers, prep.balanced, inp.params, max_depth=depth)
        metrics = P.metrics(P.predict(model, prep.test))
        parts.append(metrics.select(F.lit(depth).cast("int").alias("max_depth"), *METRIC_COLUMNS,
                                    F.lit(P.tree_of(model).numNodes).cast("int").alias("n_nodes")))
    return _union(parts)


def sampling_factor_sweep(spark: SparkSession, source_dir: str,
                          factors=(1.0, 1.7, 3.0, 0.0)) -> DataFrame:
    """How the negative keep factor trades accuracy against recall of maintenance days."""
    inp = Inputs(spark, source_dir)
    prep = current_split(inp)
    parts = []
    for factor in factors:
        kept, _ = sampling.balance(prep.train, factor, inp.params)
        kept = kept.cache()
        negatives = kept.where(F.col("label") == 0).count()
        model = P.fit_model(prep.indexers, kept, inp.params)
        metrics = P.metrics(P.predict(model, prep.test))
        parts.append(metrics.select(
            F.lit(float(factor)).alias("factor"), F.lit(negatives).cast("long").alias("kept_negatives"),
            "accuracy", "recall_0", "recall_1", "tp", "fp", "tn", "fn"))
        kept.unpersist()
    return _union(parts)


def cross_validated_tree(spark: SparkSession, source_dir: str, depths=(3, 5, 8),
                         folds: int = 3) -> DataFrame:
    """Pick the depth by k-fold accuracy on the balanced set, refit it and test it."""
    inp = Inputs(spark, source_dir)
    out = inp.out("cross_validated_tree")
    prep = current_split(inp)
    draw = C.unit_draw("fold", "aircraft_id", "flight_date", "_sample_draw")
    data = prep.balanced.withColumn("_fold", F.floor(draw * folds).cast("int"))
    scores = {}
    for depth in depths:
        accs = []
        for k in range(folds):
            model = P.fit_model(prep.indexers, data.where(F.col("_fold") != k), inp.params, depth)
            m = P.metrics(P.predict(model, data.where(F.col("_fold") == k))).first()
            if m["accuracy"] is not None:  # a fold without rows says nothing
                accs.append(m["accuracy"])
        scores[depth] = sum(accs) / len(accs) if accs else 0.0
    best = max(sorted(scores), key=lambda d: (scores[d], -d))
    model = P.fit_model(prep.indexers, prep.balanced, inp.params, best)
    model.write().overwrite().save(f"{out}/model")
    test_acc = P.metrics(P.predict(model, prep.test)).first()["accuracy"]
    rows = [(d, float(scores[d]), d == best, test_acc if d == best else None) for d in depths]
    return spark.createDataFrame(
        rows, "max_depth int, mean_accuracy double, chosen boolean, test_accuracy double")


def backtest_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Walk forward: for each month, train on days at least a horizon before it, test on it."""
    inp = Inputs(spark, source_dir)
    out = inp.out("backtest_by_month")
    params = inp.params
    matrix = current_matrix(inp)
    drawn = write_table(sampling.assign_split(matrix, params), f"{out}/drawn")
    drawn = drawn.withColumn("month", F.trunc("flight_date", "month"))
    months = [r["month"] for r in drawn.select("month").distinct().orderBy("month").collect()]
    parts = []
    for month in months[1:]:
        start = F.lit(month)
        train = drawn.where(F.col("flight_date") <= F.date_sub(start, params.horizon_days))
        test = drawn.where(F.col("month") == start)
        counts = train.agg(F.count_if(F.col("label") == 1).alias("p"),
                           F.count(F.lit(1)).alias("n")).first()
        if counts["p"] == 0:
            continue
        balanced, _ = sampling.balance(train, params=params)
        indexers = P.fit_indexers(train, params)
        model = P.fit_model(indexers, balanced, params)
        preds = P.predict(model, test.select(*schemas.MATRIX_COLUMNS))
        m = P.metrics(preds)
        parts.append(m.select(
            start.alias("month"), F.lit(counts["n"]).cast("long").alias("train_rows"),
            (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("test_rows"),
            (F.col("tp") + F.col("fn")).alias("test_positives"),
            "accuracy", "recall_1", "tp", "fp", "tn", "fn"))
    if not parts:
        return spark.createDataFrame([], (
            "month date, train_rows bigint, test_rows bigint, test_positives bigint, "
            "accuracy double, recall_1 double, tp bigint, fp bigint, tn bigint, fn bigint"))
    return write_table(_union(parts), f"{out}/results")


def top_risk_aircraft(spark: SparkSession, source_dir: str, from_date: str = DEFAULT_FROM_DATE,
                      k: int = 10) -> DataFrame:
    """Per day from ``from_date``, the ``k`` aircraft with the highest probability of an event.

    Rows are first reduced to one per aircraft-day; a day's ranking window
    then holds at most one row per aircraft of the fleet.
    """
    inp = Inputs(spark, source_dir)
    model, _ = trained(inp)
    preds = score(inp, model, from_date)
    best = (preds.groupBy("flight_date", "aircraft_id")
            .agg(F.max_by(F.struct("probability_1", "prediction"), "probability_1").alias("b")))
    order = Window.partitionBy("flight_date").orderBy(F.col("b.probability_1").desc(),
                                                      F.col("aircraft_id").asc())
    ranked = best.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "flight_date", "rank", "aircraft_id", F.col("b.probability_1").alias("probability_1"),
        F.col("b.prediction").alias("prediction"))


def prediction_rate_by_day(spark: SparkSession, source_dir: str,
                           from_date: str = DEFAULT_FROM_DATE) -> DataFrame:
    """Per scored day: rows scored, aircraft, predicted positives; appended to a monitor table."""
    inp = Inputs(spark, source_dir)
    model, _ = trained(inp)
    preds = score(inp, model, from_date)
    rates = (preds.groupBy("flight_date")
             .agg(F.count(F.lit(1)).alias("scored"),
                  F.count_distinct("aircraft_id").alias("n_aircraft"),
                  F.count_if(F.col("prediction") == 1).alias("predicted_positive"))
             .withColumn("positive_share", F.col("predicted_positive") / F.col("scored")))
    rates = rates.cache()
    (rates.withColumn("run_at", F.localtimestamp()).withColumn("from_date", F.lit(from_date))
     .write.mode("append").parquet(inp.out("prediction_rate_by_day", "monitor")))
    return rates


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class StageError(RuntimeError):
    """A stage of the end-to-end run failed; the message names the stage."""


def forecast_run_all(spark: SparkSession, source_dir: str, source: str = "store",
                     from_date: str = DEFAULT_FROM_DATE,
                     params: ForecastParams = ForecastParams()) -> DataFrame:
    """Store means, build the matrix, train and score, in order, with one parameter set.

    Each stage reads what the previous one wrote: the matrix takes its sensor
    means from the store just written (``source='store'``) or recomputes
    them from the raw files (``source='files'``); scoring loads the model the
    training stage saved. A failing stage stops the run with a ``StageError``
    naming it. Returns the keyed predictions.
    """
    from wingspan.plans.sensors import SOURCES, build_means_store

    if source not in SOURCES:
        raise ValueError(f"unknown sensor source {source!r}; use one of {', '.join(SOURCES)}")
    inp = Inputs(spark, source_dir, params)
    out = inp.out("forecast_run_all")

    def stage(name, work):
        try:
            return work()
        except Exception as err:
            raise StageError(f"stage {name} failed: {err}") from err

    store = stage("sensor_means_store", lambda: build_means_store(inp, f"{out}/means"))
    means = store if source == "store" else None
    matrix = stage("training_matrix_build",
                   lambda: build_matrix(inp, f"{out}/matrix", source, means))
    stage("model_train_evaluate", lambda: train_evaluate(inp, matrix, f"{out}/model", params))

    def scoring():
        model = PipelineModel.load(f"{out}/model/model")
        rows = X.scoring_matrix(inp.kpis, store, from_date)
        preds = P.predict(model, rows).select(*schemas.SCORING_COLUMNS, "prediction")
        return write_table(preds, f"{out}/predictions")

    return stage("score_from_date", scoring)


def train_test_split(spark: SparkSession, source_dir: str, train_share: float = 0.7) -> DataFrame:
    """Every matrix row with its side, ``train`` or ``test``, drawn by key hash."""
    inp = Inputs(spark, source_dir, ForecastParams(train_share=train_share))
    matrix = X.training_matrix(inp.kpis, inp.means, inp.qualifying, inp.params)
    return sampling.assign_split(matrix, inp.params).drop("_sample_draw")


def balanced_training_set(spark: SparkSession, source_dir: str, factor: float = 1.7) -> DataFrame:
    """Train rows with negatives kept at ``min(1, factor * p)``; every positive kept."""
    inp = Inputs(spark, source_dir, ForecastParams(sampling_factor=factor))
    matrix = X.training_matrix(inp.kpis, inp.means, inp.qualifying, inp.params)
    split = write_table(sampling.assign_split(matrix, inp.params), inp.out("balanced_training_set", "split"))
    kept, _ = sampling.balance(split.where(F.col("split") == "train"), params=inp.params)
    return kept.select(*schemas.MATRIX_COLUMNS)
