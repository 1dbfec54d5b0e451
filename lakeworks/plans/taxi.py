"""Taxi trip jobs: prepare, profile, sample, encode, train, score and record a duration model.

Raw trips are the rows of ``taxi_trips`` filed under 2016, months 1 to 4.
Profiling runs over all of those rows with whole-minute durations above
zero; the model uses the prepared (plausible) trips.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions import columns as fc
from lakeworks.operators import ml, profiling, sampling
from lakeworks.operators import trips as tr
from lakeworks.sources import files, sinks
from lakeworks.sources.tables import lasting_dir, path_exists, run_dir, shared_dir, table_path

YEAR, MONTHS = 2016, (1, 2, 3, 4)
SEED = 1234
SUMMARY_COLUMNS = ["passengerCount", "tripDistance", "startLon", "startLat", "endLon", "endLat", "rateCodeId",
                   "fareAmount", "extra", "mtaTax", "improvementSurcharge", "tipAmount", "tollsAmount",
                   "totalAmount", "puYear", "puMonth"]
CORRELATION_MEASURES = ["tripDuration", "fareAmount", "passengerCount", "tripDistance", "extra", "mtaTax",
                        "improvementSurcharge", "tipAmount", "hour", "dayofweek"]
DEFAULT_RUN = ml.BoostSettings(learning_rate=0.1, num_leaves=31, num_rounds=100)
TUNED_RUN = ml.BoostSettings(learning_rate=0.0802, num_leaves=92, num_rounds=200,
                             categorical=[c for c in ml.CATEGORICAL if c != "paymentType"])
RUNS = {"default": DEFAULT_RUN, "tuned": TUNED_RUN}
MODEL = "trip_duration_model"


def raw_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips filed under 2016, months 1 to 4."""
    return files.scan_partitions(spark, table_path(base_dir, "taxi_trips"), YEAR, MONTHS)


def profiled_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw trips with whole minutes above zero, as used by every profile."""
    return tr.with_whole_minutes(raw_trips(spark, base_dir)).filter(F.col("minutes") > 0)


def prepared_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.prepare_trips(raw_trips(spark, base_dir))


# SQL of the raw and prepared rows, used by the SQL twins below.
_RAW_SQL = "SELECT * FROM taxi_trips WHERE puYear = 2016 AND puMonth IN (1, 2, 3, 4)"
_MIN_SQL = "CAST(floor((floor(epoch(tpepDropoffDateTime)) - floor(epoch(tpepPickupDateTime))) / 60) AS BIGINT)"
_PROFILED_SQL = f"SELECT *, {_MIN_SQL} AS minutes FROM ({_RAW_SQL}) WHERE {_MIN_SQL} > 0"
PREPARED_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(tpepPickupDateTime AS DATE) AS pickupDate,
         CAST(dayofweek(tpepPickupDateTime) + 1 AS INTEGER) AS weekDay,
         dayname(tpepPickupDateTime) AS weekDayName, CAST(day(tpepPickupDateTime) AS INTEGER) AS dayofMonth,
         CAST(hour(tpepPickupDateTime) AS INTEGER) AS pickupHour,
         (floor(epoch(tpepDropoffDateTime)) - floor(epoch(tpepPickupDateTime))) / 60.0 AS tripDuration,
         CASE WHEN hour(tpepPickupDateTime) BETWEEN 7 AND 10 THEN 'MorningRush'
              WHEN hour(tpepPickupDateTime) BETWEEN 11 AND 15 THEN 'Afternoon'
              WHEN hour(tpepPickupDateTime) BETWEEN 16 AND 19 THEN 'EveningRush' ELSE 'Night' END AS timeBins
  FROM ({_RAW_SQL}))
WHERE fareAmount > 0 AND fareAmount < 100 AND tripDistance > 0 AND tripDistance < 100
  AND tripDuration > 0 AND tripDuration <= 180 AND passengerCount > 0 AND passengerCount <= 8
  AND startLat IS NOT NULL AND startLon IS NOT NULL AND endLat IS NOT NULL AND endLon IS NOT NULL"""


# ---------------------------------------------------------------- preparation

PREPARE_TAXI_TRIPS_SQL = PREPARED_SQL


def prepare_taxi_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared trips of January to April 2016, saved as the prepared trips table."""
    return sinks.publish(prepared_trips(spark, base_dir), "nyctaxi_prep")


def sample_trips(spark: SparkSession, base_dir: str, fraction: float = 0.5, seed: int = SEED) -> DataFrame:
    """Each prepared trip kept on its own with probability ``fraction``, repeatably."""
    return sampling.bernoulli_sample(prepared_trips(spark, base_dir), fraction, seed)


def sample_trips_with_replacement(spark: SparkSession, base_dir: str, fraction: float = 0.001,
                                  seed: int = SEED) -> DataFrame:
    """A with-replacement sample of prepared trips, copies per trip drawn with mean ``fraction``."""
    return sampling.sample_with_replacement(prepared_trips(spark, base_dir), fraction, seed)


def split_train_test(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Every prepared trip once, labelled train (0.75) or test (0.25), repeatably."""
    return sampling.split(prepared_trips(spark, base_dir), (0.75, 0.25), seed)


# ---------------------------------------------------------------- encoding

def index_trip_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index of every value of the seven categorical features, by falling frequency."""
    return ml.index_table(prepared_trips(spark, base_dir), ml.CATEGORICAL)


INDEX_TRIP_CATEGORIES_SQL = "\nUNION ALL\n".join(f"""
SELECT * FROM (
  SELECT '{c}' AS feature, v AS value, n,
         CAST(ROW_NUMBER() OVER (ORDER BY n DESC, v COLLATE "C") - 1 AS INTEGER) AS idx
  FROM (SELECT CAST({c} AS VARCHAR) AS v, COUNT(*) AS n FROM ({PREPARED_SQL}) WHERE {c} IS NOT NULL GROUP BY 1)
  UNION ALL
  SELECT '{c}', NULL, (SELECT COUNT(*) FROM ({PREPARED_SQL}) WHERE {c} IS NULL),
         CAST((SELECT COUNT(DISTINCT {c}) FROM ({PREPARED_SQL})) AS INTEGER))""" for c in ml.CATEGORICAL)


def one_hot_trip_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index and one-hot list of each categorical feature per prepared trip."""
    enc = ml.encode(prepared_trips(spark, base_dir), ml.CATEGORICAL)
    cols = [c for f in ml.CATEGORICAL for c in (f"{f}Idx", f"{f}Enc")]
    return enc.select(tr.PICKUP, ml.LABEL, *cols)


def assemble_trip_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One feature list per prepared trip: seven one-hot lists, passengers and distance."""
    return ml.assemble(prepared_trips(spark, base_dir)).select(tr.PICKUP, "features", ml.LABEL)


# ---------------------------------------------------------------- model

def _split(spark: SparkSession, base_dir: str, columns: Sequence[str] = ("*",)) -> tuple[DataFrame, DataFrame]:
    """Half of the prepared trips, split 0.75 / 0.25, checkpointed so both runs see the same rows.

    Only ``columns`` are kept; they do not change which trips are drawn.
    """
    shared_dir(spark)
    sides = sampling.sample_and_split(prepared_trips(spark, base_dir), 0.5, (0.75, 0.25), SEED)
    sides = sides.select(*dict.fromkeys([*columns, *(() if "*" in columns else ("side",))])).checkpoint(eager=True)
    return sides.filter("side = 'train'").drop("side"), sides.filter("side = 'test'").drop("side")


def _fit_and_score(train_df: DataFrame, test_df: DataFrame, settings: ml.BoostSettings):
    model = ml.train(train_df, settings, SEED)
    scored = ml.score(model, test_df, "prediction")
    return model, ml.regression_metrics(scored, ml.LABEL, "prediction")


def train_duration_model(spark: SparkSession, base_dir: str, settings: ml.BoostSettings = DEFAULT_RUN,
                         model_path: str | None = None) -> DataFrame:
    """Train the duration model on a sample of prepared trips, save and record it; hold-out quality.

    Without ``model_path`` the model lies below the shared folder, where a later
    application finds it for the same source folder.
    """
    train_df, test_df = _split(spark, base_dir)
    model, metrics = _fit_and_score(train_df, test_df, settings)
    metrics = metrics.checkpoint(eager=True)
    ml.record_run(model, model_path or lasting_dir(spark, MODEL, base_dir), lasting_dir(spark, "model_runs", base_dir),
                  settings, metrics.first().asDict(), train_df)
    counts = F.lit(train_df.count()).cast("long").alias("n_train")
    return metrics.select(counts, F.col("n").alias("n_test"), "mse", "rmse", "r2", "mae")


def batch_score_trips(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Score a 1% with-replacement sample of March 2016 prepared trips with the saved model.

    Raises FileNotFoundError if :func:`train_duration_model` has saved none.
    """
    path = model_path or lasting_dir(spark, MODEL, base_dir)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no saved model at {path}")
    model = PipelineModel.load(path)
    march = prepared_trips(spark, base_dir).filter(F.col("puMonth") == 3)
    sample = sampling.sample_with_replacement(march, 0.01, SEED)
    return sinks.publish(ml.score(model, sample, "predictedtripDuration"), "nyctaxi_pred")


def _fit_runs(spark: SparkSession, base_dir: str, runs: dict[str, ml.BoostSettings]) -> tuple[dict, DataFrame]:
    """The fitted model and hold-out errors of each run, all on one split, and the rows they were fitted on.

    A fit is many short passes over few rows, so the runs are fitted side by side
    and share the cluster's free cores.
    """
    used = [c for s in runs.values() for c in (*s.categorical, *s.numeric)]
    train_df, test_df = _split(spark, base_dir, [*used, ml.LABEL])

    def fit(settings: ml.BoostSettings) -> tuple[PipelineModel, dict]:
        model, metrics = _fit_and_score(train_df, test_df, settings)
        return model, metrics.first().asDict()

    with ThreadPool(len(runs)) as pool:
        return dict(zip(runs, pool.map(inheritable_thread_target(spark)(fit), runs.values()))), train_df


def compare_model_runs(spark: SparkSession, base_dir: str, runs: dict[str, ml.BoostSettings] = RUNS) -> DataFrame:
    """Fit and score each run's settings on one split; their hold-out errors."""
    fitted, _ = _fit_runs(spark, base_dir, runs)
    rows = [(name, s.learning_rate, s.num_leaves, s.num_rounds, ",".join([*s.categorical, *s.numeric]),
             *(fitted[name][1][c] for c in ("n", "mse", "rmse", "r2", "mae"))) for name, s in runs.items()]
    return spark.createDataFrame(rows, "run string, learning_rate double, num_leaves int, num_rounds int, "
                                       "features string, n_test long, mse double, rmse double, r2 double, mae double")


def record_model_run(spark: SparkSession, base_dir: str, runs_path: str | None = None,
                     runs: dict[str, ml.BoostSettings] = RUNS) -> DataFrame:
    """Fit each run's settings, save each model under its own path, append the runs to the runs table.

    The runs table (by default one per source folder below the shared
    folder) only grows: earlier runs stay. Returns the whole table.
    """
    fitted, train_df = _fit_runs(spark, base_dir, runs)
    runs_path = runs_path or lasting_dir(spark, "compared_runs", base_dir)
    for name, (model, metrics) in fitted.items():
        ml.record_run(model, f"{run_dir(spark, 'models')}/{name}", runs_path, runs[name], metrics, train_df)
    return spark.read.parquet(runs_path)


TUNING_GRID = [ml.BoostSettings(learning_rate=rate, num_leaves=leaves, num_rounds=rounds)
               for rate in (0.1, 0.0802) for leaves in (31, 92) for rounds in (100, 200)]


def tune_duration_model(spark: SparkSession, base_dir: str, grid: Sequence[ml.BoostSettings] = TUNING_GRID,
                        model_path: str | None = None) -> DataFrame:
    """Choose the best settings of a grid on validation rows; one row per combination.

    A quarter of the train rows is set aside to compare the combinations. The
    chosen one is fitted again on all train rows, saved with its feature steps (by
    default below the shared folder) and judged on the test rows, which take no
    part in anything before.
    """
    train_df, test_df = _split(spark, base_dir)
    sides = sampling.split(train_df, (0.75, 0.25), SEED + 1, labels=("fit", "validation")).checkpoint(eager=True)
    errors = ml.validation_errors(*(sides.where(F.col("side") == side).drop("side") for side in ("fit", "validation")),
                                  grid, SEED)
    best = min(range(len(grid)), key=errors.__getitem__)
    model, metrics = _fit_and_score(train_df, test_df, grid[best])
    quality = metrics.first()
    ml.record_run(model, model_path or lasting_dir(spark, "tuned_duration_model", base_dir),
                  lasting_dir(spark, "model_runs", base_dir), grid[best], quality.asDict(), train_df)
    return spark.createDataFrame(
        [(s.learning_rate, s.num_leaves, s.num_rounds, error, k == best, *((quality["rmse"], quality["r2"]) if k == best
                                                                         else (None, None)))
         for k, (s, error) in enumerate(zip(grid, errors))],
        "learning_rate double, num_leaves int, num_rounds int, validation_rmse double, chosen boolean, "
        "test_rmse double, test_r2 double")


def backtest_duration_model(spark: SparkSession, base_dir: str, months: Sequence[int] = MONTHS[1:],
                            settings: ml.BoostSettings = DEFAULT_RUN) -> DataFrame:
    """For each month, the errors of a model that was fitted on the months before it alone.

    ``baseline_rmse`` is the error of always predicting the mean duration of those
    earlier months. Every prepared trip takes part. Trips are prepared once for all
    months, and the fits share the cluster's free cores.
    """
    trips = prepared_trips(spark, base_dir).select("puMonth", *settings.categorical, *settings.numeric, ml.LABEL)
    trips = trips.persist()

    def judge(month: int) -> tuple:
        past, following = trips.where(F.col("puMonth") < month), trips.where(F.col("puMonth") == month)
        n_train, mean = past.agg(F.count(F.lit(1)), F.avg(ml.LABEL)).first()
        _, metrics = _fit_and_score(past, following, settings)
        quality = metrics.first()
        baseline = ml.regression_metrics(following.withColumn("mean", F.lit(mean)), ml.LABEL, "mean").first()
        return month, n_train, quality["n"], quality["rmse"], quality["mae"], quality["r2"], baseline["rmse"]

    try:
        with ThreadPool(len(months)) as pool:
            rows = pool.map(inheritable_thread_target(spark)(judge), months)
    finally:
        trips.unpersist()
    return spark.createDataFrame(rows, "test_month int, n_train long, n_test long, rmse double, mae double, r2 double, "
                                       "baseline_rmse double")


# ---------------------------------------------------------------- zones

ZONE_HOUR_SUMMARY_SQL = f"""
SELECT puLocationId, pickupHour, COUNT(*) AS n_trips,
       AVG(tripDuration) AS avg_duration,
       SUM(CAST(ROUND(fareAmount * 100) AS BIGINT)) / 100.0 AS total_fare,
       SUM(CAST(ROUND(tipAmount * 100) AS BIGINT)) / 100.0 AS total_tip
FROM ({PREPARED_SQL}) GROUP BY puLocationId, pickupHour"""


def zone_hour_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared trips per pickup zone and hour: count, mean duration, fares and tips.

    One zone holds a large share of all trips; the aggregation combines
    rows map-side, so that zone reaches the shuffle as one row per task and
    hour rather than as its trips.
    """
    from lakeworks.functions.aggregates import exact_sum

    trips = prepared_trips(spark, base_dir)
    return trips.groupBy("puLocationId", "pickupHour").agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg("tripDuration").alias("avg_duration"),
        exact_sum("fareAmount").alias("total_fare"), exact_sum("tipAmount").alias("total_tip"))


# ---------------------------------------------------------------- profiles

def taxi_summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, stddev, min, quartiles and max of every numeric raw column."""
    return profiling.summary_stats(raw_trips(spark, base_dir), SUMMARY_COLUMNS)


TRIP_DISCRETE_HISTOGRAMS_SQL = f"""
SELECT 'tripDuration' AS variable, minutes AS value, COUNT(*) AS n FROM ({_PROFILED_SQL}) GROUP BY 2
UNION ALL SELECT 'passengerCount', CAST(passengerCount AS BIGINT), COUNT(*) FROM ({_PROFILED_SQL}) GROUP BY 2
UNION ALL SELECT 'pickupHour', CAST(hour(tpepPickupDateTime) AS BIGINT), COUNT(*) FROM ({_PROFILED_SQL}) GROUP BY 2"""


def trip_discrete_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per whole-minute duration, per passenger count and per pickup hour."""
    return profiling.value_counts(profiled_trips(spark, base_dir), {
        "tripDuration": F.col("minutes"), "passengerCount": F.col("passengerCount"),
        "pickupHour": F.hour(tr.PICKUP)})


TRIP_LOG_HISTOGRAMS_SQL = f"""
WITH p AS ({_PROFILED_SQL}),
b AS (SELECT log10(MIN(minutes)) AS lo, log10(MAX(minutes)) AS hi, (log10(MAX(minutes)) - log10(MIN(minutes))) / 50 AS w FROM p),
x AS (SELECT CAST(CASE WHEN w = 0 THEN 0 ELSE LEAST(floor((log10(minutes) - lo) / w), 49) END AS INTEGER) AS bin, lo, w
      FROM p, b)
SELECT bin, pow(10.0, lo + bin * w) AS lower, pow(10.0, lo + (bin + 1) * w) AS upper,
       COUNT(*) AS n
FROM x GROUP BY bin, lo, w"""


def trip_log_histograms(spark: SparkSession, base_dir: str, bins: int = 50) -> DataFrame:
    """Whole-minute durations in equal-width bins on a log10 scale."""
    return profiling.log_histogram(profiled_trips(spark, base_dir), "minutes", bins)


DURATION_BIN_COUNTS_SQL = f"""
SELECT CASE WHEN minutes < 10 THEN '< 10 Mins' WHEN minutes < 30 THEN '10-30 Mins'
            WHEN minutes <= 60 THEN '30-60 Mins' WHEN minutes <= 120 THEN '1-2 Hrs'
            WHEN minutes <= 240 THEN '2-4 Hrs' ELSE '> 4 Hrs' END AS duration_bin, COUNT(*) AS n
FROM ({_PROFILED_SQL}) GROUP BY 1"""


def duration_bin_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips in six labelled duration bands."""
    trips = profiled_trips(spark, base_dir)
    return trips.groupBy(fc.duration_band("minutes").alias("duration_bin")).agg(F.count(F.lit(1)).alias("n"))


TRIP_SCATTER_DENSITY_SQL = f"""
WITH p AS ({_PROFILED_SQL})
SELECT 'distance_by_passengers' AS plot, CAST(floor(tripDistance / 1) AS BIGINT) AS x_bin,
       CAST(floor(minutes / 5) AS BIGINT) AS y_bin, CAST(passengerCount AS VARCHAR) AS hue, COUNT(*) AS n
FROM p WHERE tripDistance IS NOT NULL GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'fare_by_payment', CAST(floor(fareAmount / 5) AS BIGINT), CAST(floor(minutes / 5) AS BIGINT), paymentType, COUNT(*)
FROM p WHERE fareAmount IS NOT NULL GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'fare_by_vendor', CAST(floor(fareAmount / 5) AS BIGINT), CAST(floor(minutes / 5) AS BIGINT), vendorID, COUNT(*)
FROM p WHERE fareAmount IS NOT NULL GROUP BY 1, 2, 3, 4"""


def trip_scatter_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid counts behind the three duration scatter plots."""
    return profiling.grid_counts_many(profiled_trips(spark, base_dir), [
        ("distance_by_passengers", "tripDistance", 1.0, "minutes", 5.0, F.col("passengerCount")),
        ("fare_by_payment", "fareAmount", 5.0, "minutes", 5.0, F.col("paymentType")),
        ("fare_by_vendor", "fareAmount", 5.0, "minutes", 5.0, F.col("vendorID"))])


TRIP_BOX_STATS_SQL = f"""
WITH base AS (SELECT 'all' AS run, passengerCount, minutes FROM ({_PROFILED_SQL}) WHERE passengerCount IS NOT NULL
              UNION ALL
              SELECT 'clean', passengerCount, minutes FROM ({_PROFILED_SQL})
              WHERE passengerCount > 0 AND minutes <= 180),
q AS (SELECT run, passengerCount, COUNT(*) AS n, quantile_cont(minutes, 0.25) AS q1,
             quantile_cont(minutes, 0.5) AS median, quantile_cont(minutes, 0.75) AS q3
      FROM base GROUP BY 1, 2)
SELECT q.run, q.passengerCount, q.n, q.q1, q.median, q.q3,
       CAST(MIN(CASE WHEN minutes >= q1 - 1.5 * (q3 - q1) THEN minutes END) AS DOUBLE) AS whisker_low,
       CAST(MAX(CASE WHEN minutes <= q3 + 1.5 * (q3 - q1) THEN minutes END) AS DOUBLE) AS whisker_high,
       COUNT(CASE WHEN minutes < q1 - 1.5 * (q3 - q1) OR minutes > q3 + 1.5 * (q3 - q1) THEN 1 END) AS n_outliers
FROM q JOIN base b ON q.run = b.run AND q.passengerCount = b.passengerCount
GROUP BY q.run, q.passengerCount, q.n, q.q1, q.median, q.q3"""


def trip_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot figures of whole-minute duration per passenger count, on all and on clean trips."""
    trips = profiled_trips(spark, base_dir).filter(F.col("passengerCount").isNotNull())
    runs = (trips.select(F.lit("all").alias("run"), "passengerCount", "minutes")
            .unionByName(trips.filter((F.col("passengerCount") > 0) & (F.col("minutes") <= 180))
                         .select(F.lit("clean").alias("run"), "passengerCount", "minutes")))
    keyed = runs.withColumn("_g", F.struct("run", "passengerCount"))
    stats = profiling.box_stats(keyed, "_g", "minutes")
    return stats.select("_g.run", "_g.passengerCount", F.col("n").cast("long"), "q1", "median", "q3",
                        "whisker_low", "whisker_high", F.col("n_outliers").cast("long"))


def pickup_hour_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian density of the pickup hour over 0.0, 0.1, ..., 23.0."""
    trips = profiled_trips(spark, base_dir).withColumn("hour", F.hour(tr.PICKUP))
    return profiling.gaussian_density(trips, "hour", [k / 10 for k in range(231)])


PICKUP_HOUR_DENSITY_SQL = f"""
WITH h AS (SELECT CAST(hour(tpepPickupDateTime) AS DOUBLE) AS h FROM ({_PROFILED_SQL})),
c AS (SELECT h, COUNT(*) AS c FROM h GROUP BY h),
s AS (SELECT SUM(c) AS n, SUM(c * h) / SUM(c) AS mean FROM c),
sd AS (SELECT n, sqrt(SUM(c.c * (c.h - mean) * (c.h - mean)) / (n - 1)) AS s FROM c, s GROUP BY n, mean),
bw AS (SELECT n, s * pow(CAST(n AS DOUBLE), -0.2) AS b FROM sd WHERE n >= 2),
g AS (SELECT range / 10.0 AS x FROM range(0, 231))
SELECT g.x, SUM(c.c * exp(-pow((g.x - c.h) / b, 2) / 2)) * (1 / sqrt(2 * pi())) / (n * b) AS density
FROM g, c, bw WHERE b > 0 GROUP BY g.x, n, b"""


HOUR_WEEKDAY_DURATION_PIVOT_SQL = f"""
WITH p AS (SELECT CAST(hour(tpepPickupDateTime) AS INTEGER) AS hour, dayname(tpepDropoffDateTime) AS d, minutes
           FROM ({_PROFILED_SQL}) WHERE minutes < 180)
SELECT hour, """ + ", ".join(f"AVG(CASE WHEN d = '{d}' THEN minutes END) AS {d}"
                             for d in profiling.WEEKDAYS_MONDAY_FIRST) + " FROM p GROUP BY hour"


def hour_weekday_duration_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean whole-minute duration by pickup hour (rows) and dropoff weekday (columns)."""
    trips = (profiled_trips(spark, base_dir).filter(F.col("minutes") < 180)
             .select(F.hour(tr.PICKUP).cast("int").alias("hour"),
                     fc.full_weekday_name(tr.DROPOFF).alias("_day"), "minutes"))
    return profiling.pivot_mean(trips, "hour", "_day", profiling.WEEKDAYS_MONDAY_FIRST, "minutes")


def trip_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of ten trip measures."""
    trips = profiled_trips(spark, base_dir).select(
        F.col("minutes").cast("double").alias("tripDuration"), "fareAmount", "passengerCount", "tripDistance",
        "extra", "mtaTax", "improvementSurcharge", "tipAmount", F.hour(tr.PICKUP).alias("hour"),
        fc.weekday_monday_zero(tr.DROPOFF).alias("dayofweek"))
    return profiling.correlation_matrix(trips, CORRELATION_MEASURES)


def _corr_sql() -> str:
    m = CORRELATION_MEASURES
    base = (f"SELECT CAST(minutes AS DOUBLE) AS tripDuration, fareAmount, passengerCount, tripDistance, extra, "
            f"mtaTax, improvementSurcharge, tipAmount, hour(tpepPickupDateTime) AS hour, "
            f"isodow(tpepDropoffDateTime) - 1 AS dayofweek FROM ({_PROFILED_SQL})")
    parts = []
    for a in m:
        for b in m:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            xa = f"CASE WHEN {both} THEN CAST({a} AS DOUBLE) END"
            xb = f"CASE WHEN {both} THEN CAST({b} AS DOUBLE) END"
            r = f"covar_samp({xa}, {xb}) / NULLIF(stddev_samp({xa}) * stddev_samp({xb}), 0)"
            parts.append(f"SELECT '{a}' AS measure_a, '{b}' AS measure_b, {r} AS r FROM t")
    return f"WITH t AS ({base})\n" + "\nUNION ALL\n".join(parts)


TRIP_CORRELATION_MATRIX_SQL = _corr_sql()


def trip_outlier_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean plus three standard deviations and the 99.97th percentile per trip measure."""
    trips = raw_trips(spark, base_dir)
    return profiling.moment_thresholds(trips, {
        "tripDuration": fc.duration_minutes(tr.PICKUP, tr.DROPOFF), "tripDistance": F.col("tripDistance"),
        "fareAmount": F.col("fareAmount"), "passengerCount": F.col("passengerCount")})


TRIP_OUTLIER_THRESHOLDS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS measure, COUNT(*) AS n, AVG(x) AS mean, stddev_samp(x) AS stddev,
       AVG(x) + 3 * stddev_samp(x) AS mean_plus_3sd,
       (SELECT x FROM (SELECT x, ROW_NUMBER() OVER (ORDER BY x) AS rk, COUNT(*) OVER () AS cnt FROM v{i})
        WHERE rk = CAST(ceil(0.9997 * cnt) AS BIGINT)) AS q9997
FROM v{i}""" for i, name in enumerate(["tripDuration", "tripDistance", "fareAmount", "passengerCount"]))
TRIP_OUTLIER_THRESHOLDS_SQL = "WITH " + ", ".join(
    f"v{i} AS (SELECT CAST({expr} AS DOUBLE) AS x FROM ({_RAW_SQL}) WHERE {expr} IS NOT NULL)"
    for i, expr in enumerate(["(floor(epoch(tpepDropoffDateTime)) - floor(epoch(tpepPickupDateTime))) / 60.0",
                              "tripDistance", "fareAmount", "passengerCount"])) + TRIP_OUTLIER_THRESHOLDS_SQL
