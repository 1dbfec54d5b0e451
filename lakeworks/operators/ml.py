"""Trip-duration regression with Spark ML: index, one-hot, assemble, boosted trees.

Category indexes follow falling frequency with ties in byte order of the
value text; null and unseen values take one extra index, which one-hot
encodes as all zeros. The fitted ``PipelineModel`` carries these steps, so
scoring a new batch applies the same encoding.

Trees are fitted on one weighted row per combination of feature values, with the
mean label. With squared loss these give the trees of the single rows, since rows
with equal features always share a leaf. Combinations are far fewer than rows.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CATEGORICAL = ["storeAndFwdFlag", "timeBins", "vendorID", "weekDayName", "pickupHour", "rateCodeId",
               "paymentType"]
NUMERIC = ["passengerCount", "tripDistance"]
LABEL = "tripDuration"
PREDICTION = "prediction"
WEIGHT, SPREAD = "rows", "labelVariance"
MAX_BINS = 64  # ranges that the trees tell apart in a numeric feature
FEW_ROWS = 10_000  # up to here trees are fitted on single rows


@dataclass(frozen=True)
class BoostSettings:
    """Boosting settings: learning rate, leaves per tree (met by depth), rounds, features."""

    learning_rate: float = 0.1
    num_leaves: int = 31
    num_rounds: int = 100
    categorical: Sequence[str] = field(default_factory=lambda: list(CATEGORICAL))
    numeric: Sequence[str] = field(default_factory=lambda: list(NUMERIC))

    @property
    def max_depth(self) -> int:
        """Depth of a full binary tree with at least ``num_leaves`` leaves."""
        return max(1, math.ceil(math.log2(self.num_leaves)))


def _as_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Categorical columns as their decimal text, so numbers and strings index alike."""
    return df.withColumns({f"{c}Str": F.col(c).cast("string") for c in cols})


def index_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """feature, value, n, idx: indexes by falling count, ties by value; null takes index k.

    One pass unpivots the features and counts each (feature, value); the
    numbering window runs per feature over its distinct values only.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cols])
    counts = (df.select(F.explode(pairs).alias("p")).select("p.*")
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("feature").orderBy(F.col("n").desc(), F.col("value"))
    known = counts.filter(F.col("value").isNotNull()).withColumn("idx", (F.row_number().over(w) - 1).cast("int"))
    k = known.groupBy("feature").agg(F.count(F.lit(1)).cast("int").alias("k"))
    features = df.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    nulls = (features.join(counts.filter(F.col("value").isNull()), "feature", "left")
             .join(k, "feature", "left")
             .select("feature", F.lit(None).cast("string").alias("value"),
                     F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.coalesce("k", F.lit(0)).alias("idx")))
    return known.select("feature", "value", F.col("n").cast("long"), "idx").unionByName(nulls)


def encoding_stages(cols: Sequence[str]) -> list:
    """StringIndexer and OneHotEncoder per feature: ``<f>Idx`` and ``<f>Enc``.

    The indexer sends null and unseen values to the extra index k, which
    the encoder treats as its last category and drops, so it encodes as
    all zeros in a list of length k.
    """
    # One indexer over all columns counts every column's values in a single pass.
    indexer = StringIndexer(inputCols=[f"{c}Str" for c in cols], outputCols=[f"{c}Idx" for c in cols],
                            handleInvalid="keep", stringOrderType="frequencyDesc")
    encoder = OneHotEncoder(inputCols=[f"{c}Idx" for c in cols], outputCols=[f"{c}Enc" for c in cols],
                            handleInvalid="error", dropLast=True)
    return [indexer, encoder]


def feature_pipeline(settings: BoostSettings) -> list:
    stages = encoding_stages(settings.categorical)
    stages.append(VectorAssembler(inputCols=[f"{c}Enc" for c in settings.categorical] + list(settings.numeric),
                                  outputCol="features", handleInvalid="keep"))
    return stages


def encode(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Indexes and one-hot lists of ``cols`` fitted on ``fit_on`` (default: ``df``)."""
    model = Pipeline(stages=encoding_stages(cols)).fit(_as_text(fit_on if fit_on is not None else df, cols))
    out = model.transform(_as_text(df, cols))
    return out.withColumns({f"{c}Idx": F.col(f"{c}Idx").cast("int") for c in cols}).withColumns(
        {f"{c}Enc": vector_to_array(F.col(f"{c}Enc")) for c in cols})


def assemble(df: DataFrame, settings: BoostSettings | None = None) -> DataFrame:
    """Feature lists: one-hot lists in order, then the numeric features as doubles."""
    settings = settings or BoostSettings()
    model = Pipeline(stages=feature_pipeline(settings)).fit(_as_text(df, settings.categorical))
    out = model.transform(_as_text(df, settings.categorical))
    return out.withColumn("features", vector_to_array(F.col("features")))


def _feature_steps(settings: BoostSettings) -> list:
    """All steps from prepared trips to feature vectors, the text copies of categories included."""
    text = SQLTransformer(statement="SELECT *, " + ", ".join(
        f"CAST({c} AS STRING) AS {c}Str" for c in settings.categorical) + " FROM __THIS__")
    return [text, *feature_pipeline(settings)]


def _boosted_trees(settings: BoostSettings, seed: int) -> GBTRegressor:
    # Node-id caching pays off for deep trees only; at depths 5 to 7 it measured slower. The running
    # predictions are still checkpointed every 10 rounds, which keeps lineage short if executors are lost.
    return GBTRegressor(featuresCol="features", labelCol=LABEL, predictionCol=PREDICTION, weightCol=WEIGHT,
                        lossType="squared", maxIter=settings.num_rounds, stepSize=settings.learning_rate,
                        maxDepth=settings.max_depth, maxBins=MAX_BINS, subsamplingRate=1.0, seed=seed,
                        cacheNodeIds=False, checkpointInterval=10)


def _nearest(value: Column, marks: Sequence[float]) -> Column:
    """The nearest of the rising ``marks``, the lower one of two as near; null stays null."""
    middles = F.array(*[F.lit((low + high) / 2) for low, high in zip(marks, marks[1:])])
    below = F.size(F.filter(middles, lambda middle: middle < value))
    return F.when(value.isNotNull(), F.element_at(F.array(*map(F.lit, marks)), below + 1))


def numeric_marks(df: DataFrame, settings: BoostSettings, most_values: int = 1000) -> dict[str, list[float]]:
    """Evenly spaced quantiles of each numeric feature of more than about ``most_values`` values.

    There is one per range that the trees tell apart.
    """
    if not settings.numeric:
        return {}
    values = df.agg(*[F.approx_count_distinct(c).alias(c) for c in settings.numeric]).first()
    wide = [c for c in settings.numeric if values[c] > most_values]
    n = MAX_BINS - 1
    quantiles = df.approxQuantile(wide, [(k + 0.5) / n for k in range(n)], 0.001) if wide else []
    return {c: sorted(set(marks)) for c, marks in zip(wide, quantiles)}


def feature_groups(df: DataFrame, settings: BoostSettings, marks: dict[str, list[float]]) -> DataFrame:
    """One row per combination of feature values: the features, the mean label, its variance and the row count.

    Features with ``marks`` are moved to the nearest one first. Trees split half-way
    between neighbouring values, which is where the nearest mark changes, so a tree
    fitted on the groups sends the original values the same way. Few rows stay single,
    since grouping saves nothing there.
    """
    columns = [*settings.categorical, *settings.numeric]
    if df.count() <= FEW_ROWS:
        return df.select(*columns, LABEL, F.lit(0.0).alias(SPREAD), F.lit(1.0).alias(WEIGHT))
    near = df.withColumns({c: _nearest(F.col(c).cast("double"), m) for c, m in marks.items()}) if marks else df
    groups = near.groupBy(*columns).agg(
        F.avg(LABEL).alias(LABEL), F.var_pop(LABEL).alias(SPREAD), F.count(F.lit(1)).cast("double").alias(WEIGHT))
    # Each level of each tree is a pass over the groups; more tasks than cores only add to its fixed cost.
    return groups.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def validation_errors(fit_df: DataFrame, validation_df: DataFrame, grid: Sequence[BoostSettings], seed: int = 1234,
                      fits_at_once: int = 4) -> list[float]:
    """Root mean squared error on ``validation_df`` of a model fitted on ``fit_df``, for each of the settings.

    All settings use the same features, which are indexed, encoded and assembled
    once. Settings that differ only in their rounds share one fit: the first trees
    of the longer one are the shorter one. Fits share the cluster's free cores.
    """
    features = Pipeline(stages=_feature_steps(grid[0])).fit(fit_df)
    marks = numeric_marks(fit_df, grid[0])
    fit_on, judge_on = (features.transform(feature_groups(df, grid[0], marks))
                        .select("features", LABEL, SPREAD, WEIGHT).persist() for df in (fit_df, validation_df))
    longest: dict[tuple, BoostSettings] = {}
    for settings in sorted(grid, key=lambda s: s.num_rounds):
        longest[settings.learning_rate, settings.max_depth] = settings

    def errors(settings: BoostSettings) -> list[float]:
        return _boosted_trees(settings, seed).fit(fit_on).evaluateEachIteration(judge_on, "squared")

    try:
        with ThreadPool(fits_at_once) as pool:
            run = inheritable_thread_target(fit_df.sparkSession)(errors)
            found = dict(zip(longest, pool.map(run, longest.values())))
        # Errors are against the mean of each group; the rows' own distance from that mean comes on top.
        within = judge_on.agg(F.sum(F.col(SPREAD) * F.col(WEIGHT)) / F.sum(WEIGHT)).first()[0]
    finally:
        fit_on.unpersist()
        judge_on.unpersist()
    return [math.sqrt(found[s.learning_rate, s.max_depth][s.num_rounds - 1] + within) for s in grid]


def train(train_df: DataFrame, settings: BoostSettings, seed: int = 1234) -> PipelineModel:
    """Fit indexing, encoding, assembly and boosted regression trees on ``train_df``."""
    rows = train_df.select(*settings.categorical, *settings.numeric, LABEL).persist()
    try:
        features = Pipeline(stages=_feature_steps(settings)).fit(rows)
        groups = features.transform(feature_groups(rows, settings, numeric_marks(rows, settings)))
        groups = groups.select("features", LABEL, WEIGHT).persist()
        try:
            trees = _boosted_trees(settings, seed).fit(groups)
        finally:
            groups.unpersist()
    finally:
        rows.unpersist()
    return PipelineModel([*features.stages, trees])


def helper_columns(model: PipelineModel) -> list[str]:
    """Columns the pipeline adds besides the prediction: text copies, indexes, encodings, features."""
    added: list[str] = []
    for stage in model.stages:
        if stage.__class__.__name__ == "StringIndexerModel":
            added += stage.getInputCols() if stage.isSet("inputCols") else [stage.getInputCol()]
        for p in ("outputCol", "outputCols"):
            if stage.hasParam(p) and stage.isDefined(stage.getParam(p)):
                v = stage.getOrDefault(stage.getParam(p))
                added += v if isinstance(v, list) else [v]
    return [c for c in dict.fromkeys(added) if c != PREDICTION]


def score(model: PipelineModel, df: DataFrame, out_col: str) -> DataFrame:
    """Predict with a fitted pipeline, name the prediction ``out_col`` and drop helper columns."""
    scored = model.transform(df)
    return scored.drop(*[c for c in helper_columns(model) if c in scored.columns]).withColumnRenamed(
        PREDICTION, out_col)


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: n, mse, rmse, r2 and mae. r2 is null when the label does not vary.

    One pass: the total sum of squares is n times the population variance.
    """
    err = F.col(prediction) - F.col(label)
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                 F.sum(err * err).alias("_sse"), (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"))
    return agg.select(F.col("n").cast("long"), "mse", F.sqrt("mse").alias("rmse"),
                      (F.lit(1.0) - F.try_divide(F.col("_sse"), F.nullif(F.col("_sst"), F.lit(0.0)))).alias("r2"),
                      "mae")


def record_run(model: PipelineModel, model_path: str, runs_path: str, settings: BoostSettings, metrics: dict,
               rows: DataFrame) -> str:
    """Save the fitted pipeline and append its settings, metrics and schemas to the runs table.

    The schemas name the columns that the pipeline reads of ``rows`` and those that it adds.
    """
    spark, run_id = rows.sparkSession, uuid.uuid4().hex
    model.write().overwrite().save(model_path)
    scored = model.transform(rows.limit(0))
    row = [(run_id, model_path, float(settings.learning_rate), int(settings.num_leaves), int(settings.num_rounds),
            metrics["mse"], metrics["rmse"], metrics["r2"], metrics["mae"],
            schema_text(rows, [*settings.categorical, *settings.numeric]),
            schema_text(scored, [c for c in scored.columns if c not in rows.columns]))]
    schema = ("run_id string, model_path string, learning_rate double, num_leaves int, num_rounds int, "
              "mse double, rmse double, r2 double, mae double, input_schema string, output_schema string")
    spark.createDataFrame(row, schema).write.mode("append").parquet(runs_path)
    return run_id


def schema_text(df: DataFrame, cols: Sequence[str]) -> str:
    """Column names and types as JSON text."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return json.dumps([{"name": c, "type": types[c]} for c in cols])
