"""Queries against their reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from newsriver.plans import articles, index

CASES = [
    (index.orphan_search_docs, index.ORPHAN_SEARCH_DOCS_SQL),
    (index.missing_search_docs, index.MISSING_SEARCH_DOCS_SQL),
    (index.duplicate_search_docs, index.DUPLICATE_SEARCH_DOCS_SQL),
    (index.search_doc_drift, index.SEARCH_DOC_DRIFT_SQL),
    (articles.category_daily_counts, articles.CATEGORY_DAILY_COUNTS_SQL),
    (articles.writer_daily_output, articles.WRITER_DAILY_OUTPUT_SQL),
    (articles.top_keywords_by_category, articles.TOP_KEYWORDS_BY_CATEGORY_SQL),
]
TABLES = ["news_article", "search_docs", "landing_files", "news_messages"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, query, sql):
    root = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    expected = _rows(con.execute(sql).fetchall())
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = _rows([tuple(r) for r in query(spark, root).collect()])
    assert got == expected
