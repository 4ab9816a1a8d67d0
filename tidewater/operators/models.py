"""Learned summaries: spend clusters, backup failure risk, patron churn, access anomalies.

All training and scoring runs in Spark ML (distributed feature assembly, scaling,
k-means and logistic regression); only model coefficients and the few cluster centres
come back to the driver. Train/test splits are by a hash of the row key, so they are
stable across runs and partitionings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.times import utc_wall_time
from tidewater.operators.inventory import distinct_events


def holdout_flag(key: str | Column, percent: int = 20) -> Column:
    """True for about ``percent`` % of keys, chosen by a hash of the key."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(100)) < F.lit(percent)


# --- spend clusters ---------------------------------------------------------------------------

def spend_clusters(customers: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """K-means on (log orders, log gross spend) of customers with orders.

    Input columns: customer_id, order_count, gross. Clusters are renumbered by their
    mean gross spend, 0 the lowest, so labels are comparable between runs. Customers
    without orders form cluster -1."""
    active = customers.filter(F.col("order_count") > 0).withColumns({
        "_f_orders": F.log1p(F.col("order_count").cast("double")),
        "_f_spend": F.log1p(F.greatest(F.coalesce(F.col("gross").cast("double"), F.lit(0.0)), F.lit(0.0))),
    })
    assembled = VectorAssembler(inputCols=["_f_orders", "_f_spend"], outputCol="_raw").transform(active)
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="_cluster", maxIter=40).fit(scaled)
    scored = model.transform(scaled)
    # Renumber by mean spend: a k-row aggregate, so the ordering window is tiny.
    order = scored.groupBy("_cluster").agg(F.avg("_f_spend").alias("_m")).withColumn(
        "cluster", (F.row_number().over(Window.orderBy("_m")) - 1).cast("int")).select("_cluster", "cluster")
    labelled = scored.join(F.broadcast(order), "_cluster").select(
        "customer_id", "order_count", "gross", "cluster")
    idle = customers.filter(~(F.col("order_count") > 0)).select(
        "customer_id", "order_count", "gross", F.lit(-1).alias("cluster"))
    return labelled.unionByName(idle)


# --- logistic risk models -------------------------------------------------------------------

def fit_risk_model(df: DataFrame, key: str, label: str, categorical: Sequence[str], numeric: Sequence[str],
                   holdout_percent: int = 20, reg: float = 0.01) -> tuple[DataFrame, float]:
    """Logistic regression of ``label`` (0/1) on one-hot ``categorical`` and scaled
    ``numeric`` features, trained on the rows outside the hash hold-out.

    Returns (every row scored with ``probability`` and ``holdout``, hold-out ROC AUC).
    Unseen categories at scoring time get their own slot instead of failing."""
    prepared = df.withColumn("holdout", holdout_flag(key, holdout_percent)).withColumn(
        "_label", F.col(label).cast("double"))
    stages = []
    cat_vecs = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"_{c}_i", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"_{c}_i", outputCol=f"_{c}_v", handleInvalid="keep"))
        cat_vecs.append(f"_{c}_v")
    stages.append(VectorAssembler(inputCols=list(numeric), outputCol="_num", handleInvalid="keep"))
    stages.append(StandardScaler(inputCol="_num", outputCol="_num_s", withMean=True, withStd=True))
    stages.append(VectorAssembler(inputCols=cat_vecs + ["_num_s"], outputCol="_features"))
    stages.append(LogisticRegression(featuresCol="_features", labelCol="_label", regParam=reg,
                                     probabilityCol="_prob", rawPredictionCol="_raw", predictionCol="_pred"))
    model = Pipeline(stages=stages).fit(prepared.filter(~F.col("holdout")))
    scored = model.transform(prepared)
    held = scored.filter(F.col("holdout"))
    auc = float("nan")
    if held.select("_label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="_raw", labelCol="_label").evaluate(held)
    out = scored.withColumn("probability", vector_to_array("_prob")[1])
    drop = [c for c in out.columns if c.startswith("_")]
    return out.drop(*drop), auc


MONTH_SECONDS = 30 * 86_400


def last_known(df: DataFrame, keys: Sequence[str], at: str, value: Column, output: str, span: int = MONTH_SECONDS) -> DataFrame:
    """Adds ``output``: the last non-NULL ``value`` of earlier rows of the same ``keys``, by ``at``
    (a whole number). Histories are cut into stretches of ``span``, so a long one is shared by many tasks."""
    cut = df.withColumns({"_cut": F.floor(F.col(at) / span), "_value": value})
    earlier = Window.partitionBy(*keys, "_cut").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    last = cut.groupBy(*keys, "_cut").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col(at))).alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_cut").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*keys, "_cut", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    within = cut.withColumn("_within", F.last("_value", ignorenulls=True).over(earlier))
    return within.join(carried, [*keys, "_cut"], "left").withColumn(output, F.coalesce("_within", "_carried")).drop(
        "_cut", "_value", "_within", "_carried")


def backup_features(runs: DataFrame) -> DataFrame:
    """Finished runs with a failure label and what is known when they start: normalised kind, start
    hour, and the size of the last successful run of the same database and kind."""
    status = F.upper(F.trim("status"))
    known = runs.select(
        "run_id", F.coalesce("database_name", F.lit("UNKNOWN")).alias("database_name"),
        F.upper(F.trim(F.coalesce("kind", F.lit("UNKNOWN")))).alias("kind"), "host", status.alias("status"), "size_bytes",
        F.hour(utc_wall_time("started_at")).alias("start_hour"), F.unix_seconds("started_at").alias("_at"))
    sized = last_known(known, ["database_name", "kind"], "_at", F.when(F.col("status") == "SUCCESS", F.col("size_bytes")), "last_size")
    return sized.where(F.col("status").isin("SUCCESS", "FAILED", "CANCELLED")).select(
        "run_id", "database_name", "kind", "host", "start_hour",
        F.log1p(F.coalesce("last_size", F.lit(0)).cast("double")).alias("log_last_size"),
        F.col("last_size").isNull().cast("double").alias("no_last_size"),
        (F.col("status") == "FAILED").cast("int").alias("failed"))


def patron_features(patrons: DataFrame, rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Per patron: rental and payment history up to the last rental in the data, and the
    churn label (active = 0). Facts are aggregated per patron before the join."""
    # The scoring day is one scalar: the day of the last rental in the data.
    ref_value = rentals.agg(F.max("rental_date")).collect()[0][0]
    per_rental = rentals.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.max("rental_date").alias("_last"),
        F.count_if(F.col("return_date").isNull()).alias("unreturned"),
        F.count_distinct("staff_id").alias("staff_seen"))
    per_payment = payments.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("double").alias("paid"),
        F.count_if(F.col("amount") <= 0).alias("zero_or_refund"))
    joined = (patrons.select("customer_id", "store_id", "create_date", "active")
              .join(per_rental, "customer_id", "left").join(per_payment, "customer_id", "left")
              .withColumn("_ref", F.lit(ref_value).cast("timestamp_ntz")))
    days_since = F.datediff(F.col("_ref").cast("date"), F.col("_last").cast("date"))
    return joined.select(
        "customer_id", F.col("store_id").cast("string").alias("store"),
        F.coalesce(F.col("rentals"), F.lit(0)).cast("double").alias("rentals"),
        F.coalesce(F.col("payments"), F.lit(0)).cast("double").alias("payments"),
        F.coalesce(F.col("paid"), F.lit(0.0)).alias("paid"),
        F.coalesce(F.col("unreturned"), F.lit(0)).cast("double").alias("unreturned"),
        F.coalesce(F.col("zero_or_refund"), F.lit(0)).cast("double").alias("zero_or_refund"),
        F.coalesce(days_since, F.lit(3650)).cast("double").alias("days_since_rental"),
        F.datediff(F.col("_ref").cast("date"), F.col("create_date")).cast("double").alias("tenure_days"),
        (F.col("active") == 0).cast("int").alias("churned"),
    )


# --- access anomalies -------------------------------------------------------------------------

OFF_HOURS = (7, 19)  # statements outside [07:00, 19:00) UTC count as off-hours


def user_days(access_log: DataFrame, staff: DataFrame) -> DataFrame:
    """Per (username, UTC day): events, full scans, tables, tables new to the user,
    off-hours events and rows read; each event counted once."""
    events = distinct_events(access_log, "username", F.lower("table_name").alias("table_name"), "full_scan",
                             "rows_read", F.to_date(utc_wall_time("logged_at")).alias("day"), F.hour(utc_wall_time("logged_at")).alias("hour"))
    first_seen = events.groupBy("username", "table_name").agg(F.min("day").alias("first_day"))
    new_tables = first_seen.groupBy("username", F.col("first_day").alias("day")).agg(
        F.count(F.lit(1)).alias("new_tables"))
    days = events.groupBy("username", "day").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("full_scan")).alias("full_scans"),
        F.count_distinct("table_name").alias("tables"),
        F.count_if((F.col("hour") < OFF_HOURS[0]) | (F.col("hour") >= OFF_HOURS[1])).alias("off_hours"),
        F.coalesce(F.sum("rows_read"), F.lit(0)).alias("rows_read"))
    known = staff.select("username", F.lit(True).alias("_known")).dropDuplicates(["username"])
    out = days.join(new_tables, ["username", "day"], "left").join(known, "username", "left")
    return out.withColumns({
        "new_tables": F.coalesce(F.col("new_tables"), F.lit(0)),
        "known_user": F.coalesce(F.col("_known"), F.lit(False)),
        "log_rows_read": F.round(F.log1p(F.col("rows_read").cast("double")), 6),
    }).drop("_known")


# Row volumes span orders of magnitude, so they are scored on a log scale.
SCORED_FEATURES = ("events", "full_scans", "new_tables", "off_hours", "log_rows_read")


def anomaly_scores(days: DataFrame, features: Sequence[str] = SCORED_FEATURES, unknown_penalty: float = 3.0) -> DataFrame:
    """Score each user-day against the same user's other days.

    For every feature the robust z-score (value - median) / (1.4826 * MAD + 1) is taken
    per user, with median and MAD from approximate percentiles; the score is the largest
    positive z-score, plus ``unknown_penalty`` for users absent from staff. Higher means
    more unusual; ``reason`` names the feature that drove it."""
    med = days.groupBy("username").agg(*[
        F.percentile_approx(F.col(f).cast("double"), 0.5, 1000).alias(f"_med_{f}") for f in features])
    with_med = days.join(med, "username")
    mad = with_med.groupBy("username").agg(*[
        F.percentile_approx(F.abs(F.col(f) - F.col(f"_med_{f}")), 0.5, 1000).alias(f"_mad_{f}") for f in features])
    scored = with_med.join(mad, "username")
    zs = [((F.col(f) - F.col(f"_med_{f}")) / (F.lit(1.4826) * F.col(f"_mad_{f}") + F.lit(1.0))).alias(f)
          for f in features]
    scored = scored.withColumn("_z", F.struct(*zs))
    top = F.greatest(*[F.col(f"_z.{f}") for f in features])
    reason = F.lit(None).cast("string")
    for f in reversed(features):
        reason = F.when(F.col(f"_z.{f}") == top, F.lit(f)).otherwise(reason)
    penalty = F.when(F.col("known_user"), F.lit(0.0)).otherwise(F.lit(unknown_penalty))
    return scored.select(
        "username", "day", *features, "tables", "rows_read", "known_user",
        F.round(F.greatest(top, F.lit(0.0)) + penalty, 4).alias("score"),
        F.when(~F.col("known_user"), F.lit("unknown_user")).otherwise(reason).alias("reason"))
