"""Fetch pages politely: one host's pages one after the other, with a pause, and retries."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG = logging.getLogger(__name__)
#: Takes a link, the number of the request for it (from 1) and the link's context; returns status and HTML, or None without an answer.
Fetch = Callable[[str, int, Any], tuple[int | None, str | None] | None]


def fetch_pages(links: DataFrame, fetch: Fetch, pause: float = 1.0, tries: int = 3, context: str | None = None) -> DataFrame:
    """(link, attempts, http_status, failed, error, html) for every row of ``links``.

    A link is requested until an answer has a status from 200 to 299, at most ``tries`` times, and
    ``http_status`` is that of the last request. A fetch that raises has no answer; its message is kept
    as ``error``, and no other link suffers. All links of a host go to one task, in which at least ``pause`` seconds lie
    between two requests to it, so hosts are worked off side by side. ``context`` names a column to hand to ``fetch``.
    """
    def request(link: str, given: Any) -> tuple:
        status, error = None, None
        for attempt in range(1, tries + 1):
            if attempt > 1:
                time.sleep(pause)
            try:
                status, html = fetch(link, attempt, given) or (None, None)
                error = None
            except Exception as problem:
                LOG.warning("request %d for %s failed: %s", attempt, link, problem)
                status, html, error = None, None, f"{type(problem).__name__}: {problem}"
            if status is not None and 200 <= status < 300:
                return link, attempt, status, False, None, html
        return link, tries, status, True, error, None

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for host, link, given in zip(*(column.to_pylist() for column in batch.columns)):
                if host == last:
                    time.sleep(pause)
                last = host
                columns = [pa.array([value], kind) for value, kind in zip(request(link, given), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["link", "attempts", "http_status", "failed", "error", "html"]
    kinds = [pa.string(), pa.int32(), pa.int32(), pa.bool_(), pa.string(), pa.string()]
    host = F.lower(F.regexp_extract("link", r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    given = F.col(context) if context else F.lit(None).cast("string")
    rows = links.select(host.alias("host"), "link", given.alias("given")).repartition("host").sortWithinPartitions("host", "link")
    return rows.mapInArrow(work, "link string, attempts int, http_status int, failed boolean, error string, html string")
