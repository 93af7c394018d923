"""The remote graduation table, as read page by page.

Each fetch of the remote table is logged as one row: offset, limit, time,
HTTP status and the raw JSON body ``{"result": [record, ...]}``. Bodies are
parsed with ``from_json`` against a declared record schema and exploded on
the executors; a body is one row, so parsing spreads over as many tasks as
there are fetches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.sources.schemas import REMOTE_BODY

SNAPSHOT_COLUMNS = ("record_id", "remote_key", "tax_id", "ceremony_date", "created_at",
                    "course_code", "course_name", "hub")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add the parsed result array (NULL when the body has none) and the
    accepted flag: HTTP 200 with a result array."""
    parsed = pages.withColumn("result", F.from_json("body", REMOTE_BODY)["result"])
    return parsed.withColumn(
        "accepted", (F.col("http_status") == 200) & F.col("result").isNotNull())


def record_columns(record: str = "r") -> list:
    """Map a raw record struct to the snapshot columns (text kept exactly)."""
    r = F.col(record)
    return [
        r["sys_id"].alias("record_id"),
        r["u_ra"].alias("remote_key"),
        r["u_cpf"].alias("tax_id"),
        r["u_data_colacao_digital"].alias("ceremony_date"),
        r["sys_created_on"].try_cast("timestamp_ntz").alias("created_at"),
        r["u_curso"]["codigo"].alias("course_code"),
        r["u_curso"]["nome"].alias("course_name"),
        r["u_polo"].alias("hub"),
    ]


def page_records(pages: DataFrame) -> DataFrame:
    """Every record of every accepted fetch, with its 0-based position in
    the page and the fetch it came from."""
    accepted = parse_pages(pages).where("accepted")
    exploded = accepted.select("fetch_id", "fetched_at",
                               F.posexplode("result").alias("position", "r"))
    return exploded.select("fetch_id", "fetched_at", F.col("position").cast("int"),
                           *record_columns("r"))


def snapshot(pages: DataFrame) -> DataFrame:
    """One row per record id, taken from its latest fetch (then highest
    fetch id and position).

    Written as an aggregate (``max_by``) instead of a window, so the
    de-duplication is combined map-side and a record repeated on many pages
    never gathers in one task.
    """
    records = page_records(pages)
    latest = records.groupBy("record_id").agg(F.max_by(
        F.struct(*[c for c in SNAPSHOT_COLUMNS if c != "record_id"]),
        F.struct("fetched_at", "fetch_id", "position")).alias("rec"))
    return latest.select("record_id", *[f"rec.{c}" for c in SNAPSHOT_COLUMNS[1:]])


def page_log(pages: DataFrame) -> DataFrame:
    """Validation of the fetch log: one row per fetch with its record count,
    whether it was accepted, and how many of its records carry a record id
    that no earlier accepted fetch (by fetch time, then fetch id) holds."""
    parsed = parse_pages(pages)
    # Two aggregations, no join back: records per (record id, fetch), then
    # per record id the count held by its first fetch, summed per fetch.
    per_fetch = page_records(pages).groupBy("record_id", "fetch_id", "fetched_at").agg(
        F.count(F.lit(1)).alias("copies"))
    first = per_fetch.groupBy("record_id").agg(
        F.min(F.struct("fetched_at", "fetch_id", "copies")).alias("first"))
    new = first.groupBy(F.col("first.fetch_id").alias("fetch_id")).agg(
        F.sum("first.copies").cast("int").alias("new"))
    log = parsed.select("fetch_id", "page_offset", "http_status",
                        F.coalesce(F.size("result"), F.lit(0)).cast("int")
                         .alias("record_count"),
                        F.col("accepted"))
    log = log.withColumn("record_count",
                         F.when(F.col("record_count") < 0, 0).otherwise(F.col("record_count")))
    return (log.join(new, "fetch_id", "left")
               .select("fetch_id", "page_offset", "http_status", "record_count", "accepted",
                       F.when(F.col("accepted"), F.coalesce("new", F.lit(0)))
                        .otherwise(F.lit(0)).cast("int").alias("new_records")))


def failed_fetches(pages: DataFrame) -> DataFrame:
    """Fetches that are set aside: not HTTP 200 or without a result array."""
    return parse_pages(pages).where(~F.col("accepted")).drop("result", "accepted")


class PageLoss(RuntimeError):
    """Records of accepted pages were lost or doubled on the way to the snapshot."""


def check_snapshot(pages: DataFrame, stored: DataFrame) -> None:
    """Check a stored snapshot against its fetch log: every element of every
    accepted page was flattened exactly once, and the snapshot holds one row
    per distinct record id. Two small aggregate jobs; nothing is collected
    but four counts."""
    accepted = parse_pages(pages).where("accepted")
    expected = accepted.agg(F.coalesce(F.sum(F.size("result")), F.lit(0))).first()[0]
    records = page_records(pages)
    flat = records.agg(F.count(F.lit(1)).alias("n"),
                       F.count_distinct("record_id").alias("ids"),
                       F.max(F.col("record_id").isNull().cast("int")).alias("null_id")).first()
    ids = flat["ids"] + (flat["null_id"] or 0)
    kept = stored.count()
    if flat["n"] != expected or kept != ids:
        raise PageLoss(f"pages hold {expected} records, {flat['n']} flattened, "
                       f"{ids} distinct ids, {kept} stored")


def merge_snapshots(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """``current`` with the records of a later snapshot added, replacing those
    of equal record id."""
    kept = current.join(incoming.select(F.col("record_id").alias("new_id")),
                        current["record_id"].eqNullSafe(F.col("new_id")), "left_anti")
    return kept.unionByName(incoming)
