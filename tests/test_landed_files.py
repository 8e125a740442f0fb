"""Landed files - universe, workbooks, indicators - against plain readers of the same tables."""

from __future__ import annotations

import csv
import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from sectorflow.plans import futures, market, refresh, releases
from sectorflow.sources import indicators, universe, workbooks
from sectorflow.sources.tables import read_table

DAY = dt.date(2024, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


# ------------------------------------------------------------ universe

def test_universe_lists_equal_a_plain_split(spark, small_dir):
    lines = read_table(spark, small_dir, "universe_file")
    table = lines.toPandas().sort_values("row_no")
    want = set()
    for name, (column, sector) in universe.LISTS.items():
        kept = table[table[column].notna()]
        want |= {(name, None, c.removesuffix(".0"), int(float(kept[sector].iloc[i])) if sector and kept[sector].iloc[i] else None, i) for i, c in enumerate(kept[column])}
    for column in (c for c in table if c.startswith("watch_")):
        for i, name in enumerate(table[column]):
            if name is None:
                break
            want.add(("watch", column[6:].replace("_", " "), name, None, i))
    got = [tuple(r) for r in universe.split_universe(lines.repartition(6)).collect()]
    assert len(got) == len(want) > 100 and set(got) == want


def test_watch_list_ends_at_its_first_gap(spark):
    rows = [(i, c, s, w) for i, (c, s, w) in enumerate([("1301.0", "5.0", "CPI, s.a."), (None, None, "GDP"), ("1302", None, None), ("", None, "left over")])]
    lines = spark.createDataFrame(rows, "row_no long, code string, sector string, watch_euro_zone string")
    for column in ("etf", "etf_sector", "fx", "index", "commodity"):
        lines = lines.withColumn(column, F.lit(None).cast("string"))
    got = sorted(tuple(r) for r in universe.split_universe(lines).collect())
    assert got == [("stock", None, "1301", 5, 0), ("stock", None, "1302", None, 1), ("watch", "euro zone", "CPI, s.a.", None, 0), ("watch", "euro zone", "GDP", None, 1)]


# ------------------------------------------------------------ workbooks

def test_night_series_equal_a_replay_of_the_files(spark, small_dir, scratch_dir):
    files = read_table(spark, small_dir, "workbooks").collect()
    store = {}
    for f in sorted(files, key=lambda f: (f.landed_at, f.file_name)):
        with zipfile.ZipFile(io.BytesIO(f.content)) as outer:
            head, *rows = workbooks.sheet_rows(outer.read(outer.namelist()[0]), workbooks.NIGHT_SHEET)
        rows = [dict(zip((workbooks.NIGHT_HEADERS[h] for h in head), r + [None] * len(head))) for r in rows]
        rows = sorted((r for r in rows if r["date"] is not None), key=lambda r: r["date"])
        bars = {dt.date(1899, 12, 30) + dt.timedelta(days=int(a["date"])): [b[v] for v in futures.VALUES] for a, b in zip(rows, rows[1:])}
        stored = store.setdefault(f.file_name.rpartition("_")[0], {})
        if bars and (not stored or max(bars) > max(stored)):
            for d, values in bars.items():
                old = stored.get(d, [None] * 5)
                stored[d] = [v if o is None else o for o, v in zip(old, values)]
    got = {(r.product, r.date): list(r)[2:] for r in futures.night_futures_refresh(spark, small_dir, scratch_dir).collect()}
    assert got == {(p, d): v for p, bars in store.items() for d, v in bars.items()} and len(got) > 100
    assert spark.read.parquet(f"{scratch_dir}/unreadable").count() == 0


def test_unreadable_workbook_is_reported_and_stops_no_other(spark, small_dir):
    good = read_table(spark, small_dir, "workbooks").select("file_name", "content").limit(1)
    bad = spark.createDataFrame([("x_2024.zip", bytearray(b"no zip")), ("y_2024.zip", None)], "file_name string, content binary")
    got = workbooks.read_workbooks(good.union(bad))
    assert {r.file_name for r in got.where("error is not null").collect()} == {"x_2024.zip", "y_2024.zip"}
    assert got.where("error is null").count() > 10


# ------------------------------------------------------------ indicator files

def test_indicator_files_equal_a_plain_reading(spark, small_dir, scratch_dir):
    want = {}
    for f in read_table(spark, small_dir, "store_files").where("path like 'economic/%'").collect():
        for row in csv.DictReader(io.StringIO(f.text)):
            for header, cell in row.items():
                pair = indicators.parse_header(header)
                if pair and cell:
                    ts = dt.datetime.fromisoformat(row["Date"])
                    want.setdefault((f.path[9:-4], pair[0], ts), {})[pair[1]] = cell
    got = [r.asDict() for r in releases.indicator_store_import(spark, small_dir, scratch_dir).collect()]
    assert len(got) == len(want) > 100
    for r in got:
        assert want[r["country"], r["indicator"], r["ts"]] == {m: r[m] for m in ("actual", "forecast", "previous") if r[m] is not None}


def test_indicator_names_are_data(spark):
    text = ('Date,"(\'Sales, ex Autos\', \'forecast\')","(""Producers\' Mood"", \'actual\')","__import__(\'os\')"\n'
            '2024-01-05,"1,204.5K",,x\n2024-01-05 08:30:00,,0.1%,\n2024-01-06,,,\n')
    files = spark.createDataFrame([("economic/euro zone.csv", text), ("1h/1301.csv", "Date,Open\n2024-01-05,1"), ("economic/x.csv", "")], "path string, text string")
    got = sorted(tuple(r) for r in indicators.stored_indicators(files).collect())
    assert got == [("euro zone", "Producers' Mood", dt.datetime(2024, 1, 5, 8, 30), "0.1%", None, None),
                   ("euro zone", "Sales, ex Autos", dt.datetime(2024, 1, 5), None, "1,204.5K", None)]


# ------------------------------------------------------------ plan of the next fetch

def test_fetch_plan_modes_and_holes(spark):
    calendar = spark.createDataFrame([(day(i),) for i in range(20) if i % 7 < 5], "session_date date")
    instruments = spark.createDataFrame([("new", "n", DAY), ("fresh", "f", DAY), ("late", "l", day(2))], "symbol string, ticker string, listed_on date")
    bars = [("fresh", i) for i in (0, 1, 2, 5, 8, 11)] + [("late", i) for i in (1, 2, 4)]
    history = spark.createDataFrame([(s, day(i)) for s, i in bars], "symbol string, date date")
    got = {r.symbol: tuple(r)[2:] for r in refresh.fetch_plan(instruments, history, calendar, day(13)).collect()}
    # Sessions up to day 13 are 0-4 and 7-11; the last six start on day 4.
    assert got == {"new": ("new", dt.date(2018, 1, 14), None, 0), "fresh": ("trailing", day(4), day(11), 5), "late": ("trailing", day(4), day(4), 1)}
    later = refresh.fetch_plan(instruments, history, calendar, day(18)).where("symbol = 'late'").first()
    assert (later["mode"], later.start_date) == ("catch_up", day(4))


def test_fetch_plan_of_all_instruments(spark, small_dir):
    plan = refresh.refresh_plan(spark, small_dir)
    known = market.vendor_ticker_map(spark, small_dir).where("ticker is not null").count()
    assert plan.count() == plan.select("symbol").distinct().count() == known
    assert plan.where("missing < 0 or start_date is null").count() == 0 < plan.where("missing > 0").count()


# ------------------------------------------------------------ known values

def test_liquidity_metrics_of_known_turnover(spark):
    values = [10.0, None, 20.0] + [10.0] * 18 + [0.0, 0.0, 5.0]
    rows = spark.createDataFrame([(day(i), "A", v) for i, v in enumerate(values)], "date date, symbol string, turnover double")
    got = [tuple(r)[2:] for r in market.liquidity_metrics(rows).orderBy("date").collect()]
    assert got[:4] == [(10.0, None, None), (None, 0.0, None), (20.0, 1.0, None), (10.0, -0.5, None)]
    assert got[21] == (0.0, -1.0, -1.0)  # twenty values: 20, eighteen times 10 and 0
    assert got[22] == (0.0, None, -1.0) and got[23] == (5.0, float("inf"), pytest.approx(5 / 8.75 - 1, abs=5e-5))


def test_intraday_times_become_utc_and_daily_dates_stay(spark):
    from sectorflow.sources.vendor import normalize_bar_time
    bars = spark.createDataFrame([(DAY, dt.datetime(2024, 1, 1, 9, 15))], "date date, ts timestamp_ntz")
    assert normalize_bar_time(bars, "15m").first().ts_utc == dt.datetime(2024, 1, 1, 0, 15)
    daily = normalize_bar_time(bars, "1d").first()
    assert (daily.date, daily.ts_utc) == (DAY, dt.datetime(2023, 12, 31, 15))
