"""A control group for the advisor pilot.

Every enrolment at a pilot campus is paired with one of another campus that
is at the same stage, funded alike and pays alike. Who is paired is drawn by
a seeded digest, so a rerun keeps the pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.operators.windows import number_by_digest
from campusflow.plans.analytics import ENROLMENT_KEY, PILOT_UNITS, enrolment_profile, write_and_return
from campusflow.sinks.files import materialize

#: What a pilot student and their control have in common.
CLASSES = ("stage", "funding_class", "payment_status")


def latest_semester(profile: DataFrame) -> DataFrame:
    """One profile row per enrolment: that of its greatest semester, as text.

    Structs are compared field by field with NULL lowest, so an enrolment
    without a semester keeps its row."""
    latest = profile.groupBy(*ENROLMENT_KEY).agg(F.max(F.struct("semester", "unit_name", *CLASSES)).alias("row"))
    return latest.select(*ENROLMENT_KEY, "row.unit_name", *[f"row.{c}" for c in CLASSES])


def draw_controls(enrolments: DataFrame, pilots: Sequence[str] = PILOT_UNITS, seed: int | str = 0) -> DataFrame:
    """Pair the n-th pilot enrolment of each class with the n-th candidate.

    Candidates are enrolments at other named campuses of students who have
    none at a pilot campus. Pilots left over when a class runs out of them
    get NULL. ``enrolments`` has one row per enrolment, from
    :func:`latest_semester`.
    """
    pilot = F.coalesce(F.col("unit_name").isin(*pilots), F.lit(False))
    in_pilot = F.max(pilot).over(Window.partitionBy("student_id"))
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(c).cast("string") for c in ENROLMENT_KEY]))
    sides = enrolments.select(*ENROLMENT_KEY, *CLASSES, "unit_name", pilot.alias("pilot"), in_pilot.alias("in_pilot"), digest.alias("digest"))
    sides = materialize(sides.where("pilot OR (NOT in_pilot AND unit_name IS NOT NULL)").drop("unit_name", "in_pilot"))
    drawn = number_by_digest(sides, ("pilot", *CLASSES), "digest", ENROLMENT_KEY)
    # A position holds at most one pilot and one candidate.
    ids = F.struct(*ENROLMENT_KEY)
    pairs = drawn.groupBy(*CLASSES, "position").agg(F.max(F.when(F.col("pilot"), ids)).alias("pilot"), F.max(F.when(~F.col("pilot"), ids)).alias("control"))
    return pairs.where("pilot IS NOT NULL").select(
        "pilot.*", *CLASSES, *[F.col(f"control.{c}").alias(f"control_{c}") for c in ENROLMENT_KEY])


def pilot_control_group(spark: SparkSession, source_dir: str, output_dir: str | None = None, seed: int | str = 0) -> DataFrame:
    """Each pilot student with a comparable student of another campus, written
    as a report so that later measurements follow the same students."""
    pairs = draw_controls(latest_semester(enrolment_profile(spark, source_dir)), seed=seed)
    return write_and_return(spark, pairs, "pilot_control_group", output_dir)
