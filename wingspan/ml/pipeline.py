"""The classification pipeline: vector assembly, indexers, decision tree, label decoding.

The indexers are fitted on the whole labelled matrix and the tree on the
balanced training rows. The fitted stages are saved together as one
``PipelineModel``, so scoring applies exactly the indexing used in training
and predictions always come back in the original label terms (0 or 1), never
as an internal index.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingspan.settings import ForecastParams


@dataclass
class FittedIndexers:
    assembler: VectorAssembler
    label_model: object
    vector_model: object

    @property
    def labels(self) -> list[str]:
        return list(self.label_model.labels)


def fit_indexers(matrix: DataFrame, params: ForecastParams = ForecastParams()) -> FittedIndexers:
    """Fit the label and feature indexers on all rows of ``matrix``.

    The label index orders labels by descending frequency (ties by label
    text); features with at most ``max_categories`` distinct values become
    categorical, and unseen categories at scoring time go to an extra bucket.
    """
    assembler = VectorAssembler(inputCols=list(params.features), outputCol="features",
                                handleInvalid="error")
    vector_model = VectorIndexer(inputCol="features", outputCol="indexedFeatures",
                                 maxCategories=params.max_categories,
                                 handleInvalid="keep").fit(assembler.transform(matrix))
    return FittedIndexers(assembler, fit_label_index(matrix), vector_model)


def fit_label_index(matrix: DataFrame):
    return StringIndexer(inputCol="label", outputCol="indexedLabel", stringOrderType="frequencyDesc").fit(matrix)


def fit_model(indexers: FittedIndexers, train: DataFrame,
              params: ForecastParams = ForecastParams(), max_depth: int | None = None
              ) -> PipelineModel:
    """Fit the tree on ``train`` and chain it with the indexers and the label decoder."""
    tree = DecisionTreeClassifier(
        labelCol="indexedLabel", featuresCol="indexedFeatures", impurity="gini",
        maxDepth=params.max_depth if max_depth is None else max_depth,
        maxBins=params.max_bins, seed=params.seed, weightCol="weight")
    vector_model = indexers.vector_model
    prepared = vector_model.transform(
        indexers.label_model.transform(indexers.assembler.transform(train)))
    # Spark allows a categorical feature no more values than there are training rows. Copies of a
    # row that weigh nothing meet that rule for any training set and leave the tree as it is.
    copies = prepared.limit(1).withColumn("_copy", F.explode(F.sequence(
        F.lit(0), F.lit(params.max_categories)))).drop("_copy")
    prepared = (prepared.withColumn("weight", F.lit(1.0))
                .unionByName(copies.withColumn("weight", F.lit(0.0))))
    tree_model = tree.fit(prepared)
    decoder = IndexToString(inputCol="prediction", outputCol="predictedLabel",
                            labels=indexers.labels)
    return PipelineModel(stages=[indexers.assembler, indexers.label_model,
                                 vector_model, tree_model, decoder])


def tree_of(model: PipelineModel):
    return model.stages[3]


def positive_index(model: PipelineModel) -> int:
    labels = list(model.stages[1].labels)
    if "1" not in labels:
        raise ValueError("the model was fitted without positive labels")
    return labels.index("1")


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` (0 or 1, original label terms) and ``probability_1``.

    The label indexer is skipped when ``rows`` carry no ``label`` column, so
    unlabelled rows score as well.
    """
    scored = model.transform(rows)
    p1 = vector_to_array("probability")[positive_index(model)]
    return scored.select(
        *rows.columns,
        F.col("predictedLabel").cast("double").cast("int").alias("prediction"),
        p1.alias("probability_1"),
    )


def calibrated(model: PipelineModel, held_back: DataFrame) -> PipelineModel:
    """``model`` with one more stage, which maps the tree's score to the chance of label 1.

    The map is a rising step-like function fitted on ``held_back``, labelled
    rows that the tree was not trained on; without such rows it cannot be fitted.
    """
    if held_back.isEmpty():
        raise ValueError("no rows were held back; cannot calibrate")
    rising = IsotonicRegression(featuresCol="probability", featureIndex=positive_index(model), labelCol="label",
                                predictionCol="calibrated")
    return PipelineModel(stages=[*model.stages, rising.fit(model.transform(held_back))])


def probabilities(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add the tree's ``score`` of label 1 and its calibrated ``probability``."""
    scored = model.transform(rows)
    return scored.select(*rows.columns, vector_to_array("probability")[positive_index(model)].alias("score"),
                         F.col("calibrated").alias("probability"))


def metrics(predictions: DataFrame) -> DataFrame:
    """One row of test metrics from ``label`` and ``prediction`` (1 is positive).

    Weighted recall weights each class's recall by its share of the rows,
    which always equals accuracy; it is reported for continuity.
    """
    lab, pred = F.col("label"), F.col("prediction")
    counts = predictions.agg(
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
    )
    n = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    accuracy = F.try_divide(F.col("tp") + F.col("tn"), n)  # null without rows
    recall_0 = F.when(F.col("tn") + F.col("fp") > 0, F.col("tn") / (F.col("tn") + F.col("fp")))
    recall_1 = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
    weighted = F.try_divide(F.coalesce(recall_0, F.lit(0.0)) * (F.col("tn") + F.col("fp"))
                            + F.coalesce(recall_1, F.lit(0.0)) * (F.col("tp") + F.col("fn")), n)
    return counts.select(
        accuracy.alias("accuracy"), (1 - accuracy).alias("test_error"),
        weighted.alias("weighted_recall"), recall_0.alias("recall_0"),
        recall_1.alias("recall_1"), "tp", "fp", "tn", "fn")


def label_index(matrix: DataFrame) -> DataFrame:
    """Label -> model index by descending frequency, smaller label first on ties."""
    from pyspark.sql import Window
    counts = matrix.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col("label").asc())
    # At most two rows (the classes), so the global window is trivially small.
    return counts.select("label", "n", (F.row_number().over(order) - 1).cast("int").alias("index"))


def feature_index(matrix: DataFrame, features, max_categories: int = 5) -> DataFrame:
    """Which features are categorical, and the number of each category.

    A feature is categorical with at most ``max_categories`` distinct values;
    categories are numbered in ascending value order except that 0.0, when
    present, takes 0. Distinct values are found with one aggregation over the
    stacked features; only the few rows of categorical features are ranked.
    """
    from pyspark.sql import Window
    stacked = matrix.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
        for f in features])).alias("x")).select("x.*")
    values = stacked.groupBy("feature", "value").agg(F.lit(1).alias("_one"))
    # One row per feature: a size fixed by the feature list, safe to broadcast.
    n_distinct = values.groupBy("feature").agg(F.count(F.lit(1)).alias("n_distinct"))
    counted = values.join(F.broadcast(n_distinct), "feature")
    categorical = counted.where(F.col("n_distinct") <= max_categories)
    order = Window.partitionBy("feature").orderBy((F.col("value") != 0.0).cast("int"), "value")
    cats = categorical.select(
        "feature", F.lit(True).alias("categorical"), "n_distinct", "value",
        (F.row_number().over(order) - 1).cast("int").alias("category"))
    continuous = (n_distinct.where(F.col("n_distinct") > max_categories)
                  .select("feature", F.lit(False).alias("categorical"), "n_distinct",
                          F.lit(None).cast("double").alias("value"),
                          F.lit(None).cast("int").alias("category")))
    return cats.unionByName(continuous)


def importances(model: PipelineModel, features) -> list[tuple[str, float]]:
    """Each feature's share of the tree's impurity decrease, weighted by rows reaching a node."""
    vector = tree_of(model).featureImportances.toArray()
    return [(f, float(vector[i])) for i, f in enumerate(features)]
