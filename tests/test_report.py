"""Report queries against a brute-force Python reading of the landing files."""

import json
import re
from collections import Counter
from datetime import datetime, timedelta, timezone

import pandas as pd

from newsriver.plans import report, stores, trends

SEOUL = timezone(timedelta(hours=9))
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$")


def _instant(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    m = ISO.match(text)
    frac = (m.group(7) or ".0")[1:7].ljust(6, "0")
    off = m.group(8)
    tz = SEOUL if off is None else timezone.utc if off == "Z" else timezone(
        (1 if off[0] == "+" else -1) * timedelta(hours=int(off[1:3]), minutes=int(off[4:6])))
    try:
        return datetime(*map(int, m.groups()[:6]), int(frac), tzinfo=tz)
    except ValueError:
        return None


def _records(root):
    df = pd.read_parquet(f"{root}/landing_files.parquet").drop_duplicates(["file_name", "modified_at", "body"])
    out = []
    for body in df["body"]:
        try:
            obj = json.loads(body)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        t = _instant(obj.get("write_date") if isinstance(obj.get("write_date"), str) else None)
        kws = []
        if isinstance(obj.get("keywords"), str):
            try:
                arr = json.loads(obj["keywords"])
                kws = [k for k in arr if isinstance(k, str)] if isinstance(arr, list) else []
            except ValueError:
                pass
        out.append((t, kws))
    return out


def _expected_top(root, report_date, trim=False):
    end = datetime.fromisoformat(report_date).replace(tzinfo=SEOUL)
    start = end - timedelta(days=1)
    c = Counter()
    for t, kws in _records(root):
        if t is not None and start <= t < end:
            for k in kws:
                k = k.strip() if trim else k
                if not trim or k:
                    c[k] += 1
    ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    return [(i + 1, k, n) for i, (k, n) in enumerate(ranked)]


def test_top_keywords_matches_brute_force(spark, odd_root, sf01_root):
    for root in (odd_root, sf01_root):
        for d in ("2026-03-15", "2026-03-10", "2026-03-24"):
            got = [tuple(r) for r in report.top_keywords(spark, root, d).collect()]
            assert got == _expected_top(root, d), (root, d)


def test_trimmed_top_keywords(spark, odd_root):
    got = [tuple(r) for r in report.top_keywords_trimmed(spark, odd_root, "2026-03-15").collect()]
    assert got == _expected_top(odd_root, "2026-03-15", trim=True)


def test_empty_window_gives_no_report(spark, odd_root):
    assert report.daily_keyword_report(spark, odd_root, "2020-01-01").count() == 0


def test_backfill_equals_single_dates(spark, odd_root):
    b = report.backfill_daily_reports(spark, odd_root, "2026-03-10", "2026-03-12")
    for d in ("2026-03-10", "2026-03-11", "2026-03-12"):
        one = [(r["rank"], r["keyword"], r["count"]) for r in
               b.filter(f"report_date = date'{d}'").orderBy("rank").collect()]
        assert one == _expected_top(odd_root, d)


def test_archive_law(spark, odd_root, tmp_path):
    wh = str(tmp_path)
    scanned = report.scan_landing_files(spark, odd_root).count()
    archived = report.archive_landing(spark, odd_root, "2026-03-15", wh).count()
    remaining = stores.live_landing(spark, odd_root, wh).dropDuplicates(stores.FILE_KEY).count()
    assert archived > 0 and remaining > 0 and archived + remaining == scanned
    assert report.archive_landing(spark, odd_root, "2026-03-15", wh).isEmpty()


def test_approx_top_keywords_bounds(spark, sf01_root):
    exact = trends.keyword_trends(spark, sf01_root).toPandas()
    approx = trends.approx_top_keywords(spark, sf01_root).toPandas()
    for day, g in exact.groupby("day"):
        total, truth = g["count"].sum(), dict(zip(g.keyword, g["count"]))
        a = dict(zip(*[approx[approx.covered_date == day][c] for c in ("keyword", "approx_count")]))
        assert len(a) <= 10 and all(abs(truth[k] - n) <= 0.001 * total for k, n in a.items())
        tenth = sorted(truth.values())[-10:][0]
        assert {k for k, n in truth.items() if n > tenth + 0.002 * total} <= set(a)
