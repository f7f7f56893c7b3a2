"""Jobs around the forecast: what it warned of, which subsystems it suits, and training from an exported matrix."""

from __future__ import annotations

from dataclasses import replace
from urllib.parse import quote

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingspan.ml import pipeline as P
from wingspan.operators import labels as L
from wingspan.operators import maintenance as M
from wingspan.operators import sampling
from wingspan.plans import matrix as X
from wingspan.plans.common import Inputs, write_table
from wingspan.plans.model import METRIC_COLUMNS, score_from_date, train_evaluate
from wingspan.sources import libsvm

SUBSYSTEM_METRICS = ["accuracy", "recall_0", "recall_1", "tp", "fp", "tn", "fn"]


def event_warning_report(spark: SparkSession, source_dir: str, from_date: str = X.DEFAULT_FROM_DATE) -> DataFrame:
    """For every qualifying event since a date, whether the forecast warned of it and how many days ahead."""
    inp = Inputs(spark, source_dir)
    events = inp.qualifying.where(F.col("event_date") >= F.lit(from_date).cast("date"))
    return L.event_warnings(events, score_from_date(spark, source_dir, from_date), inp.params.horizon_days)


def forecast_by_subsystem(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and test the forecast for every subsystem in the maintenance log, on one shared split.

    One stored matrix carries the subsystems with an event ahead of each day,
    so a subsystem's labels need no join of their own. Subsystems without a
    positive training row are reported without metrics.
    """
    inp = Inputs(spark, source_dir)
    out, params = inp.out("forecast_by_subsystem"), inp.params
    events = M.unscheduled(inp.events, params)
    split = sampling.assign_split(X.build_matrix(inp, f"{out}/matrix", exports=False), params)
    ahead = L.subsystems_ahead(events, params.horizon_days)
    rows = write_table(split.drop("label").join(ahead, ["aircraft_id", "flight_date"], "left"), f"{out}/rows")
    in_train = F.col("split") == "train"
    sizes = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(in_train).alias("train")).first()
    positives = {r["subsystem"]: r for r in rows.select("split", F.explode("subsystems").alias("subsystem"))
                 .groupBy("subsystem").agg(F.count(F.lit(1)).alias("n"), F.count_if(in_train).alias("train")).collect()}
    counts = events.groupBy("subsystem").agg(F.count(F.lit(1)).alias("n")).orderBy("subsystem").collect()
    shared, parts = None, []
    for subsystem, n_events in counts:
        found = positives.get(subsystem)
        head = [F.lit(subsystem).alias("subsystem"), F.lit(n_events).cast("long").alias("n_events"),
                F.lit(sizes["n"]).cast("long").alias("rows"), F.lit(found["n"] if found else 0).cast("long").alias("positives"),
                F.lit(sizes["n"] - sizes["train"]).cast("long").alias("test_rows")]
        if not found or not found["train"]:
            kinds = ["double"] * 3 + ["long"] * 4
            parts.append(spark.range(1).select(*head, *[F.lit(None).cast(t).alias(c) for c, t in zip(SUBSYSTEM_METRICS, kinds)]))
            continue
        label = F.coalesce(F.array_contains("subsystems", F.lit(subsystem)), F.lit(False)).cast("int")
        data = rows.withColumn("label", label).drop("subsystems")
        share = sampling.negative_keep_fraction(found["train"], sizes["train"] - found["train"], params.sampling_factor)
        balanced = data.where(in_train & ((F.col("label") == 1) | (F.col("_sample_draw") < share)))
        # The features are the same for all subsystems, only the labels differ.
        shared = replace(shared, label_model=P.fit_label_index(data)) if shared else P.fit_indexers(data, params)
        model = P.fit_model(shared, balanced, params)
        model.write().overwrite().save(f"{out}/models/subsystem-{quote(subsystem, safe='')}")
        parts.append(P.metrics(P.predict(model, data.where(~in_train))).select(*head, *SUBSYSTEM_METRICS))
    if not parts:
        return spark.createDataFrame([], "subsystem string, n_events long, rows long, positives long, test_rows long, "
                                         "accuracy double, recall_0 double, recall_1 double, tp long, fp long, tn long, fn long")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return write_table(result, f"{out}/results")


def model_train_from_libsvm(spark: SparkSession, source_dir: str, matrix_path: str | None = None) -> DataFrame:
    """Train, evaluate and save the tree from LIBSVM text alone, by default the exported matrix of the folder."""
    inp = Inputs(spark, source_dir)
    if matrix_path is None:
        X.libsvm_export(spark, source_dir)
        matrix_path = inp.out("libsvm_export", "lines")
    features, values = inp.params.features, vector_to_array("features")
    rows = libsvm.read(spark, matrix_path, len(features)).select(
        *[values[i].alias(f) for i, f in enumerate(features)], F.col("label").cast("int").alias("label"))
    metrics, _, prep = train_evaluate(inp, rows, inp.out("model_train_from_libsvm"), assign=sampling.assign_split_by_values)
    counts = sampling.class_counts(prep.split).first()
    return metrics.select(F.lit(counts["rows"]).cast("long").alias("rows"), F.lit(counts["positives"]).cast("long").alias("positives"),
                          *METRIC_COLUMNS, "train_rows", "test_rows")
