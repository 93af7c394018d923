"""Arrears: how enrolments move between payment statuses from month to month,
and which will leave tuition unpaid next."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.functions import rules
from campusflow.plans.analytics import DUE_MONTH, ENROLMENT_KEY, flag_instalments
from campusflow.sinks.files import materialize
from campusflow.sources.tables import read_table


def monthly_status(billing: DataFrame) -> DataFrame:
    """One payment status per enrolment and due month, over all funding types."""
    flagged = flag_instalments(billing.where(F.col("due_month").isNotNull()))
    sums = flagged.groupBy(*ENROLMENT_KEY, "due_month").agg(*[F.sum(c).alias(c) for c in ("valid", "paid", "unpaid")])
    return sums.select(*ENROLMENT_KEY, "due_month", rules.payment_status("paid", "unpaid", "valid").alias("status"))


def status_transitions(monthly: DataFrame) -> DataFrame:
    """Enrolments per due month, status and status one month later (NULL if the
    enrolment has none there: a later month never fills the gap), with their
    share of all that had the first status."""
    following = Window.partitionBy(*ENROLMENT_KEY).orderBy("due_month")
    next_month = F.lead("due_month").over(following) == F.col("due_month") + 1
    moved = monthly.select("due_month", F.col("status").alias("from_status"),
                           F.when(next_month, F.lead("status").over(following)).alias("to_status"))
    counts = moved.groupBy("due_month", "from_status", "to_status").agg(F.count(F.lit(1)).alias("enrolment_count"))
    everyone = F.sum("enrolment_count").over(Window.partitionBy("due_month", "from_status"))
    return counts.withColumn("share", F.col("enrolment_count") / everyone)


def payment_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrears building up and clearing from one due month to the next."""
    return status_transitions(monthly_status(read_table(spark, source_dir, "billing")))


#: What the risk is learned from. Texts count as categories, hashed into a
#: fixed number of weights.
RISK_FEATURES = ("last_month", "balance", "funding", "stage", "status")
RISK_WEIGHTS = 256


def payment_histories(billing: DataFrame, enrolments: DataFrame, due_month: int) -> DataFrame:
    """One row per enrolment and month with valid instalments, up to
    ``due_month``: whether any is ``unpaid``, and what was known before.

    ``last_month`` is 1 if the month before was left unpaid, -1 if paid and 0
    if nothing was due. ``balance`` runs from -1 (all earlier months paid) to 1
    (none), and is drawn to 0 where there are few.
    """
    valid = flag_instalments(billing.where(F.col("due_month") <= due_month)).where("valid = 1")
    months = valid.groupBy(*ENROLMENT_KEY, "due_month").agg(F.max("unpaid").alias("unpaid"), F.min("funding").alias("funding"))
    by_month = Window.partitionBy(*ENROLMENT_KEY).orderBy("due_month")
    earlier = by_month.rowsBetween(Window.unboundedPreceding, -1)
    sign = 2 * F.col("unpaid") - 1
    follows = F.lag("due_month").over(by_month) == F.col("due_month") - 1
    known = months.select("*", F.when(follows, F.lag(sign).over(by_month)).otherwise(0).cast("double").alias("last_month"),
                          F.coalesce(F.sum(sign).over(earlier) / (F.count("unpaid").over(earlier) + 1), F.lit(0.0)).alias("balance"))
    students = enrolments.groupBy(*ENROLMENT_KEY).agg(F.min(rules.course_stage()).alias("stage"), F.min("status").alias("status"))
    return known.join(students, list(ENROLMENT_KEY), "left")


def estimate_risk(histories: DataFrame, due_month: int) -> DataFrame:
    """The chance, from 0 to 1, that an enrolment leaves ``due_month`` unpaid.

    A logistic regression learns from the latest earlier month how its
    outcomes followed from what was known before it. How ``due_month`` itself
    turned out is never looked at. One more paid and one more unpaid
    enrolment of average risk keep estimates off 0 and 1; without any earlier
    month every risk is one half.
    """
    coming = histories.where(F.col("due_month") == due_month)
    last = histories.where(F.col("due_month") < due_month).agg(F.max("due_month")).first()[0]
    if last is None:
        return coming.select(*ENROLMENT_KEY, F.lit(0.5).alias("risk"))
    hasher = FeatureHasher(inputCols=list(RISK_FEATURES), outputCol="features", numFeatures=RISK_WEIGHTS)
    past = hasher.transform(histories.where(F.col("due_month") == last)).select("features", F.col("unpaid").cast("double").alias("label"))
    model = LogisticRegression(regParam=0.01).fit(past)
    n = past.count()
    chance = vector_to_array("probability")[1]
    return model.transform(hasher.transform(coming)).select(*ENROLMENT_KEY, ((n * chance + 1) / (n + 2)).alias("risk"))


def arrears_risk(spark: SparkSession, source_dir: str, due_month: int = DUE_MONTH) -> DataFrame:
    """The enrolments due in a month with their risk of leaving it unpaid, so
    that advisors call the likeliest first."""
    histories = payment_histories(read_table(spark, source_dir, "billing"), read_table(spark, source_dir, "enrolments"), due_month)
    return estimate_risk(materialize(histories), due_month)
