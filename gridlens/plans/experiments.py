"""Imputation experiments on the complete AT load series.

Windows of known load are hidden at many gap sizes and anchor positions,
filled by each method, and scored against the hidden truth.  The trial
table (sizes x anchors) is small; the work is the joins that fetch each
trial's rows, so everything stays in Spark except the exponential-smoothing
fits, which run as one bounded pandas group per trial.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.calendar import weekday_no
from gridlens.functions.numeric import round_half_even
from gridlens.operators.features import ewm_means
from gridlens.operators.impute import ets_fill, harmonic_fill
from gridlens.plans.series import load_positions
from gridlens.sources.feeds import table_path
from gridlens.storage import materialize, source_version, stage_path

SERIES = "AT"
GAP_SIZES = list(range(2, 95, 4))
#: Long gaps, for which the imputer changes its method.
LONG_GAP_SIZES = list(range(100, 476, 25))
N_ANCHORS = 24

TRIAL_SCHEMA = T.StructType([
    T.StructField("n", T.IntegerType()),
    T.StructField("anchor", T.LongType()),
    T.StructField("method", T.StringType()),
    T.StructField("mae", T.DoubleType()),
])


def series_rows(spark: SparkSession, data_dir: str, country: str = SERIES) -> DataFrame:
    """One country's load rows with ``pos`` 0..N-1, weekday number and time of day."""
    return (
        load_positions(spark, data_dir)
        .where(F.col("country") == country)
        .select("pos", "utc_timestamp", "load_actual", weekday_no("utc_timestamp").alias("weekday_no"), "hour_minute")
    )


def trial_table(rows: DataFrame, sizes=GAP_SIZES, n_anchors: int = N_ANCHORS, room: int = 100) -> DataFrame:
    """Gap sizes x anchors: ``p = 1 + floor(j (N - room) / n_anchors)``, ``j = 0..n_anchors-1``.

    ``room`` keeps the last anchor's gap and the two rows after it inside the series.
    """
    spark = rows.sparkSession
    total = rows.select(F.count(F.lit(1))).scalar()
    return spark.range(n_anchors).select(
        F.explode(F.array(*[F.lit(int(s)) for s in sizes])).alias("n"),
        (F.lit(1) + F.floor(F.col("id") * (total - room) / n_anchors)).cast("long").alias("anchor"),
    )


def hidden_rows(rows: DataFrame, trials: DataFrame) -> DataFrame:
    """Every hidden row of every trial with its truth and the three known points."""
    known = rows.select("pos", "load_actual")
    t = (
        trials.join(known.select(F.col("pos").alias("_p0"), F.col("load_actual").alias("v0")),
                    F.col("_p0") == F.col("anchor") - 1)
        .join(known.select(F.col("pos").alias("_p1"), F.col("load_actual").alias("v1")),
              F.col("_p1") == F.col("anchor") + F.col("n"))
        .join(known.select(F.col("pos").alias("_p2"), F.col("load_actual").alias("v2")),
              F.col("_p2") == F.col("anchor") + F.col("n") + 1)
        .where(F.col("v0").isNotNull() & F.col("v1").isNotNull() & F.col("v2").isNotNull())
        .drop("_p0", "_p1", "_p2")
    )
    h = t.withColumn("pos", F.explode(F.sequence(F.col("anchor"), F.col("anchor") + F.col("n") - 1)))
    return h.join(rows.withColumnRenamed("load_actual", "truth"), "pos")


def interpolator_fills(rows: DataFrame, hidden: DataFrame) -> DataFrame:
    """Nearest, linear, quadratic and weekday-profile fills of the hidden rows."""
    x0 = F.col("anchor") - 1
    x1 = F.col("anchor") + F.col("n")
    x2 = x1 + 1
    q = F.col("pos")
    nearest = F.when((q - x0) <= (x1 - q), F.col("v0")).otherwise(F.col("v1"))
    linear = F.col("v0") + (F.col("v1") - F.col("v0")) * (q - x0) / (x1 - x0)
    quad = (
        F.col("v0") * (q - x1) * (q - x2) / ((x0 - x1) * (x0 - x2))
        + F.col("v1") * (q - x0) * (q - x2) / ((x1 - x0) * (x1 - x2))
        + F.col("v2") * (q - x0) * (q - x1) / ((x2 - x0) * (x2 - x1))
    )
    # Weekday profile without the trial's own hidden rows.
    cell = ["weekday_no", "hour_minute"]
    totals = rows.where(F.col("load_actual").isNotNull()).groupBy(*cell).agg(
        F.sum(F.col("load_actual").cast("decimal(38,6)")).alias("_tot_s"), F.count("load_actual").alias("_tot_c")
    )
    own = hidden.where(F.col("truth").isNotNull()).groupBy("n", "anchor", *cell).agg(
        F.sum(F.col("truth").cast("decimal(38,6)")).alias("_own_s"), F.count("truth").alias("_own_c")
    )
    h = hidden.join(totals, cell, "left").join(own, ["n", "anchor", *cell], "left")
    rest_c = F.col("_tot_c") - F.coalesce(F.col("_own_c"), F.lit(0))
    rest_s = (F.col("_tot_s") - F.coalesce(F.col("_own_s"), F.lit(0).cast("decimal(38,6)"))).cast("decimal(38,12)")
    profile = F.when(rest_c > 0, F.bround(rest_s / rest_c, 2).cast("double"))
    return h.select(
        "n", "anchor", "pos", "truth",
        F.inline(F.array(
            F.struct(F.lit("nearest").alias("method"), nearest.alias("fill")),
            F.struct(F.lit("linear").alias("method"), linear.alias("fill")),
            F.struct(F.lit("quadratic").alias("method"), quad.alias("fill")),
            F.struct(F.lit("weekday_profile").alias("method"), profile.alias("fill")),
        )),
    )


def trial_errors(fills: DataFrame) -> DataFrame:
    """MAE of each trial and method over hidden rows with a known truth."""
    err = F.when(F.col("truth").isNotNull(), F.abs(F.col("fill") - F.col("truth")))
    return fills.groupBy("n", "anchor", "method").agg(F.avg(err).alias("mae")).select(
        F.col("n").cast("int"), F.col("anchor").cast("long"), "method", "mae"
    )


def _trial_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return stage_path(spark, name, source_version(spark, table_path(data_dir, "load_wide")),
                      source_version(spark, table_path(data_dir, "holiday_calendar")))


def score_interpolators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest, linear, quadratic and weekday-profile fills scored on hidden AT windows.

    The trial table is saved as a headed CSV file and read back.
    """
    rows = series_rows(spark, data_dir).persist()
    trials = trial_table(rows)
    errors = trial_errors(interpolator_fills(rows, hidden_rows(rows, trials)))
    path = _trial_path(spark, data_dir, "interpolator_trials")
    errors.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return spark.read.schema(TRIAL_SCHEMA).option("header", True).csv(path)


def summarize_trials(trials: DataFrame, digits: int = 3) -> DataFrame:
    """Mean and sample standard deviation of each method's error per gap size; best method flagged."""
    s = trials.groupBy("n", "method").agg(F.avg("mae").alias("_mean"), F.stddev_samp("mae").alias("_sd"))
    best = s.groupBy("n").agg(F.min(F.struct("_mean", "method")).alias("_b"))
    out = s.join(best, "n")
    return out.select(
        "n", "method",
        round_half_even("_mean", digits).alias("mean_mae"),
        round_half_even("_sd", digits).alias("sd_mae"),
        (F.col("method") == F.col("_b.method")).alias("is_best"),
    )


def best_imputer_by_gap_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gap size and method: mean and spread of interpolation error, and the best method."""
    return summarize_trials(score_interpolators(spark, data_dir))


def model_fills(rows: DataFrame, hidden: DataFrame) -> DataFrame:
    """Exponential-smoothing and harmonic-regression forecasts of the hidden rows.

    Each trial is one gap of the series, identified by (n, anchor); its
    models see only the rows before it.
    """
    gid = ["n", "anchor"]
    series = rows.withColumn("_series", F.lit(1))
    gaps = hidden.groupBy(*gid).agg(F.min("pos").alias("gap_start"), F.max("pos").alias("gap_end")).withColumn(
        "_series", F.lit(1)
    )
    ets = ets_fill(series, gaps, ["_series"], "pos", "load_actual", gap_id=gid).drop("_series")
    targets = hidden.select(*gid, "pos", F.col("anchor").alias("gap_start")).withColumn("_series", F.lit(1))
    harm = harmonic_fill(series, targets, ["_series"], "pos", "load_actual", gap_id=gid)
    h = hidden.select(*gid, "pos", "truth")
    return (
        h.join(ets.select(*gid, "pos", "ets"), gid + ["pos"], "left")
        .join(harm.select(*gid, "pos", "harmonic"), gid + ["pos"], "left")
    )


def smoothed(rows: DataFrame, hidden: DataFrame, fill: DataFrame, method: str, alpha: float = 0.5) -> DataFrame:
    """Forecast placed between the known rows and smoothed with an exponentially weighted mean."""
    gkey = ["n", "anchor"]
    edges = hidden.select(*gkey, "v0", "v1", "v2").distinct().select(
        *gkey,
        F.inline(F.array(
            F.struct((F.col("anchor") - 1).alias("pos"), F.col("v0").alias("fill")),
            F.struct((F.col("anchor") + F.col("n")).alias("pos"), F.col("v1").alias("fill")),
            F.struct((F.col("anchor") + F.col("n") + 1).alias("pos"), F.col("v2").alias("fill")),
        )),
    )
    seq = fill.select(*gkey, "pos", F.col(method).alias("fill")).unionByName(edges)
    sm = ewm_means(seq, gkey, "pos", "fill", {"smooth": alpha})
    return sm.select(*gkey, "pos", "smooth")


def imputer_trials(rows: DataFrame, trials: DataFrame) -> DataFrame:
    """Error rows of all eight methods for every trial."""
    hidden = hidden_rows(rows, trials).persist()
    basic = interpolator_fills(rows, hidden)
    models = model_fills(rows, hidden).persist()
    parts = [basic]
    for method, name in (("ets", "ets"), ("harmonic", "harmonic")):
        parts.append(models.select("n", "anchor", "pos", "truth", F.lit(name).alias("method"), F.col(method).alias("fill")))
        sm = smoothed(rows, hidden, models, method)
        parts.append(
            models.select("n", "anchor", "pos", "truth").join(sm, ["n", "anchor", "pos"], "left")
            .select("n", "anchor", "pos", "truth", F.lit(name + "_smooth").alias("method"), F.col("smooth").alias("fill"))
        )
    allf = parts[0]
    for p in parts[1:]:
        allf = allf.unionByName(p)
    return trial_errors(allf)


def imputer_comparison_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight fill methods scored on hidden AT windows of 2 to 475 rows at many anchors.

    Methods: nearest, linear, quadratic, weekday profile, exponential
    smoothing, harmonic regression, and both model forecasts smoothed
    between the known edge rows.  One error row per trial and method is
    written to the stage folder and returned.
    """
    rows = series_rows(spark, data_dir).persist()
    trials = trial_table(rows).unionByName(trial_table(rows, LONG_GAP_SIZES, room=max(LONG_GAP_SIZES) + 5))
    path = _trial_path(spark, data_dir, "imputer_sweep_to_long_gaps")
    return materialize(imputer_trials(rows, trials), path)


def mask_gaps(rows: DataFrame, n_gaps: int = 48, warmup: int = 2879, seed: int = 21) -> tuple[DataFrame, DataFrame]:
    """Hide ``n_gaps`` reproducible gaps of sizes 2, 4, ... after a protected warm-up.

    Gap ``g`` has ``2g`` rows and starts at a position drawn from a hash of
    the seed and ``g``, uniformly in ``[w, N - size]`` with
    ``w = min(warmup, N - 97)``.  Returns the gap table and the masked
    series (``load_actual`` NULL on hidden rows, ``truth`` alongside).
    """
    spark = rows.sparkSession
    total = rows.select(F.count(F.lit(1))).scalar()
    g = spark.range(1, n_gaps + 1).select(F.col("id").cast("int").alias("gap_no"), total.alias("_N"))
    g = g.withColumns({"size": (2 * F.col("gap_no")).cast("int"), "_w": F.least(F.lit(warmup), F.col("_N") - 97)})
    span = F.col("_N") - F.col("size") - F.col("_w") + 1
    g = g.withColumn("start", (F.col("_w") + F.pmod(F.xxhash64(F.lit(seed), F.col("gap_no")), span)).cast("long"))
    g = g.withColumn("end", F.col("start") + F.col("size") - 1)
    # Overlap by a sweep over gaps ordered by start: an earlier gap reaching this start,
    # or the next gap starting before this end.
    w = Window.orderBy("start", "gap_no")
    g = g.withColumns({
        "_prev_end": F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1)),
        "_next_start": F.lead("start").over(w),
    })
    g = g.withColumn(
        "overlaps",
        F.coalesce(F.col("_prev_end") >= F.col("start"), F.lit(False))
        | F.coalesce(F.col("_next_start") <= F.col("end"), F.lit(False)),
    )
    ts = rows.select("pos", "utc_timestamp")
    gaps = (
        g.join(ts.select(F.col("pos").alias("start"), F.col("utc_timestamp").alias("start_ts")), "start")
        .join(ts.select(F.col("pos").alias("end"), F.col("utc_timestamp").alias("end_ts")), "end")
    )
    hidden = g.select(F.explode(F.sequence("start", "end")).alias("pos")).distinct().withColumn("_hidden", F.lit(True))
    masked = rows.join(hidden, "pos", "left").select(
        "pos", "utc_timestamp",
        F.when(F.col("_hidden").isNull(), F.col("load_actual")).alias("load_actual"),
        F.col("load_actual").alias("truth"),
        F.coalesce("_hidden", F.lit(False)).alias("hidden"),
    )
    return gaps, masked


def mask_random_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """48 reproducible gaps of sizes 2 to 96 hidden in the AT series after a warm-up.

    Writes the masked series with the truth alongside and checks that the
    hidden rows equal the union of the gaps.
    """
    rows = series_rows(spark, data_dir)
    gaps, masked = mask_gaps(rows)
    path = _trial_path(spark, data_dir, "masked_series")
    stored = materialize(masked, path)
    union = gaps.select(F.explode(F.sequence("start", "end")).alias("p")).distinct().count()
    hidden = stored.where("hidden").count()
    if union != hidden:
        raise AssertionError(f"hidden rows {hidden} differ from the union of gaps {union}")
    return gaps.select("gap_no", "size", "start_ts", "end_ts", "overlaps")
