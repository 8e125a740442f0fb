"""Economic-release jobs against their reference SQL, plus merge laws and round trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sectorflow.operators import releases as rel
from sectorflow.plans import releases, releases_sql
from sectorflow.sources import indicators
from tests.compare import assert_same, rows_of

CASES = [
    (releases.clean_releases, releases_sql.CLEAN_RELEASES_SQL),
    (releases.match_watchlist, releases_sql.MATCH_WATCHLIST_SQL),
    (releases.latest_release, releases_sql.LATEST_RELEASE_SQL),
    (releases.release_history, releases_sql.RELEASE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    df = job(spark, root)
    assert_same(df, root, sql, df.columns)


def test_clean_release_times(spark):
    raw = spark.createDataFrame(
        [(1, 10, "a", "jp", "09/06/2020", "08:15", "CPI", "1%", None, None),
         (2, 10, "b", "jp", "09/06/2020", "All Day", "CPI", "1%", None, None),
         (3, 10, "c", "jp", "09/06/2020", "24:00", "CPI", "1%", None, None),
         (4, 10, "d", "jp", "31/02/2020", "08:00", "CPI", "1%", None, None),
         (5, 10, "e", "jp", "09/06/2020", "08:00", "CPI", "", None, None),
         (6, 11, None, "jp", "09/06/2020", "08:00", "CPI", "1%", None, None),
         (7, 11, "g", "jp", "09/06/2020", "08:00", "CPI", "1%", None, None)],
        "seq long, batch_id long, id string, country string, date string, time string, "
        "event string, actual string, forecast string, previous string")
    got = {r["seq"]: r["ts"] for r in rel.clean_releases(raw).collect()}
    assert got == {1: dt.datetime(2020, 6, 9, 8, 15), 2: dt.datetime(2020, 6, 9),
                   3: dt.datetime(2020, 6, 9)}


def test_prefix_match_is_literal(spark):
    rels = spark.createDataFrame(
        [(1, 1, "CPI (YoY) Japan", dt.datetime(2020, 1, 1), "1", None, None),
         (2, 1, "cpi (YoY)", dt.datetime(2020, 1, 1), "1", None, None),
         (3, 1, "CP", dt.datetime(2020, 1, 1), "1", None, None)],
        "seq long, batch_id long, event string, ts timestamp, actual string, forecast string, "
        "previous string")
    wl = spark.createDataFrame([("japan", "CPI", 0), ("us", "CPI (YoY)", 1), ("us", "CPI ", 2)],
                               "country string, prefix string, ordinal long")
    got = sorted((r["seq"], r["ordinal"]) for r in rel.match_watchlist(rels, wl, [3, 9, 4]).collect())
    assert got == [(1, 0), (1, 1), (1, 2)]


def test_history_law_and_incremental(spark, small_dir, scratch_dir):
    """Applying batches in two runs equals one run; re-applying changes nothing."""
    matched = releases.match_watchlist(spark, small_dir).cache()
    cut = matched.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    store = f"{scratch_dir}/store"
    releases.refresh_release_history(spark, matched.where(F.col("batch_id") <= cut), store,
                                     f"{scratch_dir}/s1")
    twice = releases.refresh_release_history(spark, matched.where(F.col("batch_id") > cut), store,
                                             f"{scratch_dir}/s2")
    once = rel.merge_history(matched)
    cols = ["country", "indicator", "ts", "actual", "forecast", "previous"]
    want = rows_of(once.toPandas(), cols)
    assert rows_of(twice.toPandas(), cols) == want
    again = releases.refresh_release_history(spark, matched, store, f"{scratch_dir}/s3")
    assert rows_of(again.toPandas(), cols) == want


def test_indicator_table_round_trip(spark, small_dir):
    back = releases.read_indicator_table(spark, small_dir)
    latest = releases.latest_release(spark, small_dir).drop("seq")
    cols = ["country", "indicator", "ts", "actual", "forecast", "previous"]
    a = rows_of(back.toPandas(), cols)
    b = rows_of(latest.toPandas(), cols)
    assert len(a) == len(b)
    # Empty strings and nulls both read back from CSV; compare the keys and the actual value.
    assert [x[:4] for x in a] == [x[:4] for x in b]


def test_indicator_files_with_columns_of_their_own(spark, scratch_dir):
    """Made-up files of two countries; one indicator has an apostrophe, one a comma."""
    files = {"japan": "ts,\"('CPI', 'actual')\",\"('CPI', 'previous')\"\n2024-01-05 08:30:00,1.5,1.4\n",
             "united states": "ts,\"(\"\"Moody's\"\", 'actual')\",\"('GDP, real', 'forecast')\",other\n"
                              "2024-01-06 08:30:00,Aa1,2.1,9\n2024-01-07 08:30:00,,,9\n"}
    for country, text in files.items():
        os.makedirs(f"{scratch_dir}/country={country}")
        with open(f"{scratch_dir}/country={country}/a.csv", "w") as out:
            out.write(text)
    got = indicators.read_indicator_table(spark, scratch_dir).drop("ts").collect()
    assert sorted(map(tuple, got), key=lambda row: row[:2]) == [
        ("japan", "CPI", "1.5", None, "1.4"), ("united states", "GDP, real", None, "2.1", None),
        ("united states", "Moody's", "Aa1", None, None)]
    folder = f"{scratch_dir}/again"
    wide = spark.sql("select 'x' country, timestamp'2024-01-05 08:30:00' ts, '3' as `Moody's, \"A\"|actual`")
    indicators.write_indicator_tables(wide, folder)
    assert [tuple(r)[1] for r in indicators.read_indicator_table(spark, folder).collect()] == ["Moody's, \"A\""]


def test_batches_keep_their_order_beyond_exact_doubles(spark):
    at, big = dt.datetime(2024, 1, 5), 2**53
    rows = [("c", "i", at, n, n, value, None, None) for n, value in ((big + 1, "later"), (big, "first"), (big + 2, "last"))]
    matched = spark.createDataFrame(rows, "country string, indicator string, ts timestamp_ntz, batch_id long, seq long, actual string, forecast string, previous string")
    assert rel.merge_history(matched).first().actual == "first"
    stored = spark.createDataFrame([("c", "i", at, "stored", None, None)], "country string, indicator string, ts timestamp_ntz, actual string, forecast string, previous string")
    assert rel.merge_history(matched, stored).first().actual == "stored"
