"""The remote graduation table read page by page, as a Spark data source.

The remote table is served by offset and limit, sized by the
``X-Total-Count`` header of a first request. The source plans one input
partition per page and each partition fetches its page on an executor, so
pages are fetched in parallel (bounded by the number of task slots) and a
failed fetch is retried as a task. Its rows are the fetch log itself, one
row per page, in the same shape as the stored ``remote_pages`` table:
``fetch_id, page_offset, page_limit, fetched_at, http_status, body``.
Parsing and de-duplication happen downstream with ``from_json``
(``campusflow.sources.remote``), so a page that shifted between requests or
failed is handled in one place.

Two transports are built in: ``http`` (the standard library's urllib, with
display values and no reference links requested, ordered by record id so
offsets are stable) and ``file`` (a local JSON array of records, with
deletes recorded as marker files), which lets the whole read, reconcile and
delete loop run without a server.
"""

from __future__ import annotations

import datetime as _dt
import json
import math
import os
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from campusflow.sources.schemas import REMOTE_PAGES

PAGE_SIZE = 10000


# ---------------------------------------------------------------------------
# Transports

class HttpTransport:
    """GET pages of a REST table; DELETE records by id."""

    def __init__(self, options: dict):
        self.endpoint = options["endpoint"].rstrip("/")
        self.token = os.environ.get(options.get("token_env", ""), "") \
            if options.get("token_env") else ""
        self.created_after = options.get("created_after")
        self.timeout = float(options.get("timeout", "60"))

    def _request(self, url: str, method: str = "GET"):
        req = urllib.request.Request(url, method=method)
        req.add_header("Accept", "application/json")
        if self.token:
            req.add_header("Authorization", f"Bearer {self.token}")
        return urllib.request.urlopen(req, timeout=self.timeout)

    def _query(self, offset: int, limit: int) -> str:
        params = {"sysparm_offset": offset, "sysparm_limit": limit,
                  "sysparm_display_value": "true",
                  "sysparm_exclude_reference_link": "true"}
        query = "ORDERBYsys_id"
        if self.created_after:
            query = f"sys_created_on>{self.created_after}^" + query
        params["sysparm_query"] = query
        return f"{self.endpoint}?{urllib.parse.urlencode(params)}"

    def total(self) -> int:
        with self._request(self._query(0, 1)) as resp:
            total = resp.headers.get("X-Total-Count")
        if total is None or not total.strip().isdecimal():
            raise OSError(f"{self.endpoint} reports no total; an unknown size is not an empty table")
        return int(total)

    def page(self, offset: int, limit: int) -> tuple[int, str]:
        try:
            with self._request(self._query(offset, limit)) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")

    def delete(self, record_id: str) -> bool:
        try:
            with self._request(f"{self.endpoint}/{urllib.parse.quote(record_id)}", "DELETE"):
                return True
        except urllib.error.HTTPError as err:
            if err.code == 404:  # already gone: the delete is done
                return True
            raise


class FileTransport:
    """A JSON array of records in a local file; deletes are marker files in
    a folder beside it, so deleting twice is the same as deleting once."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.deleted = options.get("deleted_dir", self.path + ".deleted")

    def _records(self) -> list:
        with open(self.path, encoding="utf-8") as fh:
            records = json.load(fh)
        gone = set(os.listdir(self.deleted)) if os.path.isdir(self.deleted) else set()
        return sorted((r for r in records if r.get("sys_id") not in gone),
                      key=lambda r: r.get("sys_id") or "")

    def total(self) -> int:
        return len(self._records())

    def page(self, offset: int, limit: int) -> tuple[int, str]:
        return 200, json.dumps({"result": self._records()[offset:offset + limit]})

    def delete(self, record_id: str) -> bool:
        os.makedirs(self.deleted, exist_ok=True)
        with open(os.path.join(self.deleted, record_id), "w", encoding="utf-8"):
            pass
        return True


TRANSPORTS = {"http": HttpTransport, "file": FileTransport}


def transport_for(options: dict):
    return TRANSPORTS[options.get("transport", "http")](options)


# ---------------------------------------------------------------------------
# Data source

class PageInput(InputPartition):
    def __init__(self, index: int, offset: int, limit: int):
        super().__init__(index)
        self.index, self.offset, self.limit = index, offset, limit


class PagedTableReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.page_size = int(self.options.get("page_size", PAGE_SIZE))

    def partitions(self):
        """One partition per page; the ceiling avoids an empty last page."""
        total = transport_for(self.options).total()
        pages = math.ceil(total / self.page_size)
        return [PageInput(i, i * self.page_size, self.page_size) for i in range(pages)]

    def read(self, partition: PageInput | None):
        if partition is None:  # an empty table plans no page at all
            return
        status, body = transport_for(self.options).page(partition.offset, partition.limit)
        yield (partition.index + 1, partition.offset, partition.limit,
               _dt.datetime.now(), status, body)


class PagedTableSource(DataSource):
    """``spark.read.format("paged_table")`` with options ``transport``
    (``http`` or ``file``), ``endpoint`` or ``path``, ``page_size`` and
    optionally ``created_after`` and ``token_env``."""

    @classmethod
    def name(cls) -> str:
        return "paged_table"

    def schema(self):
        return REMOTE_PAGES

    def reader(self, schema):
        return PagedTableReader(self.options)


def scan_paged(spark: SparkSession, page_size: int = PAGE_SIZE, **options) -> DataFrame:
    """Read a paged REST table as its fetch log (one row per page)."""
    spark.dataSource.register(PagedTableSource)
    reader = spark.read.format("paged_table").option("page_size", str(page_size))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
