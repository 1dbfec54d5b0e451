"""Write-back of new model descriptions: validate requests, number them, append two tables.

A request carries a description text and a model id. Requests are checked
as one batch; accepted ones get consecutive description ids after the
largest existing one and a culture code derived from the new id, so a
retried batch gives the same codes. The description rows are appended
before the bridge rows that point at them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.operators.ids import consecutive_ids
from lakeworks.sources import sinks

MAX_DESCRIPTION_CHARS = 200


def review_requests(requests: DataFrame, descriptions: DataFrame, models: DataFrame,
                    max_chars: int = MAX_DESCRIPTION_CHARS) -> DataFrame:
    """One row per request: request_id, model_id, accepted, reason, new_description_id, culture.

    ``requests`` has request_id, text and model_id. A text longer than
    ``max_chars`` characters is ``too_long``; otherwise an unknown model is
    ``unknown_model``. Accepted requests are numbered by request_id after
    the largest existing ProductDescriptionID (0 if none).
    """
    known = models.select(F.col("ProductModelID").alias("model_id")).distinct().withColumn("_known", F.lit(True))
    flagged = (requests.join(known, "model_id", "left")
               .withColumn("reason", F.when(F.length("text") > max_chars, F.lit("too_long"))
                           .when(F.col("_known").isNull(), F.lit("unknown_model"))))
    start = descriptions.agg(F.max("ProductDescriptionID")).first()[0] or 0
    accepted = consecutive_ids(flagged.filter(F.col("reason").isNull()), [F.col("request_id")],
                               "new_description_id", start=int(start) + 1)
    accepted = accepted.withColumn("culture", F.substring(F.sha2(F.col("new_description_id").cast("string"), 256), 1, 6))
    rejected = (flagged.filter(F.col("reason").isNotNull())
                .withColumn("new_description_id", F.lit(None).cast("long"))
                .withColumn("culture", F.lit(None).cast("string")))
    cols = [F.col("request_id").cast("long"), F.col("model_id").cast("long"),
            F.col("reason").isNull().alias("accepted"), "reason", "new_description_id", "culture", "text"]
    return accepted.select(*cols).unionByName(rejected.select(*cols))


def append_accepted(reviewed: DataFrame, description_path: str, bridge_path: str, now: str) -> None:
    """Append accepted requests: descriptions first, then one bridge row each."""
    ok = reviewed.filter("accepted")
    t = F.lit(now).cast("timestamp_ntz")
    sinks.write_append(ok.select(F.col("new_description_id").alias("ProductDescriptionID"),
                                 F.col("text").alias("Description"), F.expr("uuid()").alias("rowguid"),
                                 t.alias("ModifiedDate")), description_path)
    sinks.write_append(ok.select(F.col("model_id").alias("ProductModelID"),
                                 F.col("new_description_id").alias("ProductDescriptionID"),
                                 F.rpad(F.col("culture"), 6, " ").alias("Culture"),
                                 F.expr("uuid()").alias("rowguid"), t.alias("ModifiedDate")), bridge_path)


def write_back_descriptions(requests: DataFrame, description_path: str, bridge_path: str,
                            models: DataFrame, now: str) -> DataFrame:
    """Review a batch of requests against the description table at ``description_path``
    and append the accepted ones to both tables; returns the review of every request."""
    spark = requests.sparkSession
    reviewed = review_requests(requests, spark.read.parquet(description_path), models)
    reviewed = reviewed.checkpoint(eager=True)
    append_accepted(reviewed, description_path, bridge_path, now)
    return reviewed.drop("text")


def assign_ids(batch: DataFrame, existing: DataFrame, id_col: str, order: list, existing_col: str | None = None) -> DataFrame:
    """Give batch rows consecutive ids after the largest id in ``existing``, in ``order``."""
    start = existing.agg(F.max(existing_col or id_col)).first()[0] or 0
    return consecutive_ids(batch, order, id_col, start=int(start) + 1)
