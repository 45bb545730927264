"""Risk scores learned from the stored data: absence risk, academic status risk and upload anomalies."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators import sync as S
from rollbook.operators.merge import drop_rejected
from rollbook.operators.scan import DIGEST, with_digest

ATT_KEY = ["sbrn", "subject_id", "semester", "section", "class_date"]
SCORE_FROM = _dt.date(2024, 11, 1)
# Pseudo-count of the hierarchical smoothing: a student with few classes
# leans on the wider average.
PRIOR_WEIGHT = 5.0


def absence_training_rows(att: DataFrame, changes: DataFrame, before=SCORE_FROM) -> DataFrame:
    cols = ["sbrn", "subject_id", "semester", "class_date", "attended"]
    rows = att.select(*cols).unionByName(changes.select(*cols))
    return rows.where((F.col("class_date") < F.lit(before)) & F.col("attended").isNotNull())


def absence_model(train: DataFrame) -> dict[str, DataFrame]:
    """Smoothed absence rates: global, per student, per (student, subject, semester), per weekday.

    Each level is shrunk toward the level above with ``PRIOR_WEIGHT``
    pseudo-observations, an empirical-Bayes estimate that needs only
    grouped counts, so training is a few partial aggregates.
    """
    absent = F.when(F.col("attended") == 0, 1.0).otherwise(0.0)
    glob = train.agg(F.avg(absent).alias("g"))
    stu = train.groupBy("sbrn").agg(F.sum(absent).alias("a"), F.count(F.lit(1)).alias("n"))
    sub = train.groupBy("sbrn", "subject_id", "semester").agg(F.sum(absent).alias("a2"), F.count(F.lit(1)).alias("n2"))
    day = train.groupBy(F.weekday("class_date").alias("wd")).agg(F.avg(absent).alias("wr"))
    return {"global": glob, "student": stu, "subject": sub, "weekday": day}


def score_absence(keys: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """p_absent for each record key from the smoothed rates (equal features give equal scores)."""
    k = PRIOR_WEIGHT
    g = model["global"].first()["g"] or 0.0
    j = (keys.join(model["student"], "sbrn", "left")
         .join(model["subject"], ["sbrn", "subject_id", "semester"], "left")
         .join(F.broadcast(model["weekday"]), F.weekday("class_date") == F.col("wd"), "left"))
    r_s = (F.coalesce("a", F.lit(0.0)) + F.lit(k * g)) / (F.coalesce("n", F.lit(0)) + F.lit(k))
    r_ss = (F.coalesce("a2", F.lit(0.0)) + F.lit(k) * r_s) / (F.coalesce("n2", F.lit(0)) + F.lit(k))
    day_lift = F.coalesce(F.col("wr"), F.lit(g)) / F.lit(g if g > 0 else 1.0)
    p = F.least(F.greatest(r_ss * day_lift, F.lit(0.0)), F.lit(1.0))
    return j.select(*ATT_KEY, p.alias("p_absent"))


def absence_risk(att: DataFrame, changes: DataFrame, score_from=SCORE_FROM) -> DataFrame:
    """Train on classes before ``score_from``; score the distinct record keys of accepted
    change uploads dated from ``score_from``."""
    model = absence_model(absence_training_rows(att, changes, score_from))
    ok = drop_rejected(changes, S.attendance_rejections(changes))
    keys = ok.where(F.col("class_date") >= F.lit(score_from)).select(*ATT_KEY).distinct()
    return score_absence(keys, model)


def academic_status_risk(students: DataFrame, att: DataFrame, sem_results: DataFrame,
                         sub_results: DataFrame) -> DataFrame:
    """Probability that a student is detained or struck off, from attendance and results.

    Features per student: attendance rate, latest-attempt mean SGPA and
    number of failed subject results; a logistic regression (Spark ML,
    trained with distributed aggregation) fits them to the current status.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    rate = att.groupBy("sbrn").agg(F.avg(F.when(F.col("attended") == 1, 1.0).otherwise(0.0)).alias("attendance_rate"))
    latest = (sem_results.groupBy("sbrn", "semester").agg(F.max(F.struct("attempt", "sgpa")).alias("r"))
              .groupBy("sbrn").agg(F.avg("r.sgpa").alias("mean_sgpa")))
    fails = (sub_results.where(F.upper(F.trim("status")).isin("FAIL", "FAILED", "RE-APPEAR", "ABSENT"))
             .groupBy("sbrn").agg(F.count(F.lit(1)).alias("failed_subjects")))
    st = students.select("sbrn", F.upper(F.trim("academic_status")).alias("_st"))
    feats = (st.join(rate, "sbrn", "left").join(latest, "sbrn", "left").join(fails, "sbrn", "left")
             .withColumn("attendance_rate", F.coalesce("attendance_rate", F.lit(1.0)))
             .withColumn("mean_sgpa", F.coalesce("mean_sgpa", F.lit(0.0)))
             .withColumn("failed_subjects", F.coalesce("failed_subjects", F.lit(0)).cast("double"))
             .withColumn("label", F.coalesce(F.col("_st").isin("DETAINED", "STRUCK_OFF"), F.lit(False)).cast("double")))
    va = VectorAssembler(inputCols=["attendance_rate", "mean_sgpa", "failed_subjects"], outputCol="features")
    data = va.transform(feats)
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(data)
    scored = model.transform(data)
    from pyspark.ml.functions import vector_to_array

    return scored.select("sbrn", "attendance_rate", "mean_sgpa", F.col("failed_subjects").cast("long").alias("failed_subjects"),
                         vector_to_array("probability")[1].alias("risk"))


def upload_anomalies(changes: DataFrame, outcomes: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per upload: size, share of re-sent keys, share of stale rows and copies, scored against
    the client's own history (largest absolute z-score over the measures)."""
    # Keys are numbered after the shuffle: an upload rarely repeats one, so counting them before fills memory and saves nothing.
    same = Window.partitionBy("client_id", "upload_id", *DIGEST).orderBy("upload_id")
    ch = (with_digest(changes.select("client_id", "upload_id", *ATT_KEY), ATT_KEY).withColumn("_n", F.row_number().over(same))
          .groupBy("client_id", "upload_id").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_n") == 1).alias("_keys")))
    stale = (outcomes.groupBy("upload_id")
             .agg(F.avg(F.when(F.col("outcome") == "stale", 1.0).otherwise(0.0)).alias("stale_share")))
    a = (ch.join(stale, "upload_id", "left")
         .select(F.lit("attendance_changes").alias("source"), "client_id", "upload_id", "rows",
                 (F.lit(1.0) - F.col("_keys") / F.col("rows")).alias("repeat_share"),
                 F.coalesce("stale_share", F.lit(0.0)).alias("stale_share")))
    rec = uploads.groupBy("client_id", "upload_id", "seq").agg(F.count(F.lit(1)).alias("_n"))
    b = (rec.groupBy("client_id", "upload_id")
         .agg(F.sum("_n").alias("rows"), (F.lit(1.0) - F.count(F.lit(1)) / F.sum("_n")).alias("repeat_share"))
         .select(F.lit("sync_uploads").alias("source"), "client_id", "upload_id", F.col("rows").cast("long"),
                 "repeat_share", F.lit(0.0).alias("stale_share")))
    allu = a.unionByName(b)
    measures = ("rows", "repeat_share", "stale_share")
    # Per-client baselines are partial aggregates joined back, so a client
    # with a large share of the uploads does not gather on one task.
    stats = allu.groupBy("source", "client_id").agg(
        *[F.avg(m).alias(f"_mu_{m}") for m in measures], *[F.stddev_pop(m).alias(f"_sd_{m}") for m in measures])
    j = allu.join(stats, ["source", "client_id"])
    z = None
    for m in measures:
        mu, sd = F.col(f"_mu_{m}"), F.col(f"_sd_{m}")
        zm = F.when(sd > 0, F.abs(F.col(m) - mu) / sd).otherwise(F.lit(0.0))
        z = zm if z is None else F.greatest(z, zm)
    return j.select(*allu.columns, z.alias("score"))
