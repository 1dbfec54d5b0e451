"""Quality classifier by co-training: a text view and a metadata view teach each other.

One classifier sees only a document's words, the other only its source,
language and layout. In every round, each labels the unlabelled documents
that it is sure of, and the other learns from those labels too. At the end
both scores are calibrated on labelled documents that neither has seen, and
combined into one probability for every document.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.frames import saved
from lakeworks.sources.tables import read_table

VIEWS = ("words", "metadata")
SYMBOLS = "#*$%&|<>!"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HELD_OUT, LABELLED, POOL, SPARE = "held out", "labelled", "pool", "spare"


def _share(text: Column, characters: str) -> Column:
    size = F.greatest(F.length(text), F.lit(1))
    return (F.length(text) - F.length(F.translate(text, characters, ""))) / size


def with_views(docs: DataFrame) -> DataFrame:
    """Add the vectors ``words`` and ``metadata`` to rows of ``text``, ``lang`` and ``source``; drop these three."""
    text = F.coalesce("text", F.lit(""))
    split = F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda word: word != "")
    lines = F.size(F.split(text, "\n"))
    layout = {"_size": F.log1p(F.length(text)), "_lines": F.log1p(lines), "_line_size": F.log1p(F.length(text) / lines),
              "_symbols": _share(text, SYMBOLS), "_capitals": _share(text, CAPITALS), "_digits": _share(text, "0123456789"),
              "_variety": F.size(F.array_distinct(split)) / F.greatest(F.size(split), F.lit(1))}
    named = F.array(*(F.concat(F.lit(f"{c} "), F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in ("lang", "source")))
    rows = docs.select("*", split.alias("_split"), named.alias("_named"), *(c.cast("double").alias(n) for n, c in layout.items()))
    rows = HashingTF(numFeatures=1 << 16, binary=True, inputCol="_split", outputCol="words").transform(rows)
    rows = HashingTF(numFeatures=1 << 10, binary=True, inputCol="_named", outputCol="_origin").transform(rows)
    rows = VectorAssembler(inputCols=["_origin", *layout], outputCol="metadata").transform(rows)
    return rows.drop("text", "lang", "source", "_split", "_named", "_origin", *layout)


def _fit(rows: DataFrame, features: str, strength: float = 0.01) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol=features, labelCol="label", maxIter=25, regParam=strength).fit(rows)


def _add_score(rows: DataFrame, model: LogisticRegressionModel, name: str) -> DataFrame:
    """Add the log odds that a document is good."""
    scored = model.transform(rows)
    return (scored.withColumn(name, vector_to_array("rawPrediction")[1])
            .drop("rawPrediction", "probability", "prediction"))


def train_views(sample: DataFrame, rounds: int = 3, sure: float = 3.0) -> dict[str, LogisticRegressionModel]:
    """One classifier per view, after ``rounds`` exchanges of labels.

    ``sample`` has ``part`` (labelled or pool), ``label`` and the two vectors. A
    view's label for a pool document counts if its log odds are at least ``sure``
    either way.
    """
    labelled, pool = sample.where(F.col("part") == LABELLED), sample.where(F.col("part") == POOL)
    models = {view: _fit(labelled, view) for view in VIEWS}
    for _ in range(rounds):
        taught = {}
        for view, teacher in zip(VIEWS, reversed(VIEWS)):
            guesses = _add_score(pool, models[teacher], "odds").where(F.abs("odds") >= sure)
            guesses = guesses.withColumn("label", (F.col("odds") > 0).cast("double")).drop("odds")
            taught[view] = _fit(labelled.unionByName(guesses), view)
        models = taught
    return models


def pick_labelled(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Id, label and part of every labelled document: at most ``size`` to learn from, every fourth held out; others spare."""
    good = F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), 1.0).otherwise(0.0)
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min(good).alias("label"))
    part = F.when(F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(4)) == 0, HELD_OUT).otherwise(LABELLED)
    picked = (known.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
              .select("doc_id", part.alias("part")))
    return known.join(picked, "doc_id", "left").select("doc_id", "label", F.coalesce("part", F.lit(SPARE)).alias("part"))


def with_parts(docs: DataFrame, picked: DataFrame) -> DataFrame:
    """Add ``label`` and ``part``: the picked documents, and all without a label as the pool."""
    return (docs.join(picked, "doc_id", "left").fillna({"label": 0.0, "part": POOL})
            .where(F.col("part") != SPARE))


def score_documents(docs: DataFrame, labels: DataFrame, sample_size: int = 10_000) -> DataFrame:
    """Quality score and verdict of every document.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` has
    ``doc_id``, ``quality`` and ``toxic`` (0 or 1). Other columns are ignored. A
    good document has quality 1 and isn't toxic. The classifiers are fitted on at
    most ``sample_size`` labelled documents, picked by a hash of the id, and on all
    documents without a label. Returns ``doc_id``, ``words_score`` and ``metadata_score`` (log
    odds), ``score`` (probability of being good) and ``kept`` (at least one
    half). Null texts count as empty. If the labels hold only one verdict, every
    document gets that one; if they are too few to both fit and calibrate on good
    and bad documents, every document is kept.
    """
    docs = docs.select("doc_id", "text", "lang", "source")
    picked = saved(pick_labelled(docs, labels, sample_size), "cotraining")
    found = {tuple(row) for row in picked.where(F.col("part") != SPARE).select("part", "label").distinct().collect()}
    if len(found) < 4:
        labels_found = {label for _, label in found}
        verdict = labels_found.pop() if len(labels_found) == 1 else 1.0
        nothing = F.lit(0.0)
        return docs.select("doc_id", nothing.alias("words_score"), nothing.alias("metadata_score"),
                           F.lit(verdict).alias("score"), F.lit(verdict >= 0.5).alias("kept"))
    sample = saved(with_views(with_parts(docs, picked)), "cotraining")
    models = train_views(sample.where(F.col("part") != HELD_OUT))

    def score(rows: DataFrame) -> DataFrame:
        for view in VIEWS:
            rows = _add_score(rows, models[view], f"{view}_score").drop(view)
        return VectorAssembler(inputCols=[f"{view}_score" for view in VIEWS], outputCol="both").transform(rows)

    combined = _fit(score(sample.where(F.col("part") == HELD_OUT)), "both", strength=0.0)
    scored = combined.transform(score(with_views(docs))).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "words_score", "metadata_score", "score", (F.col("score") >= 0.5).alias("kept"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    return score_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
