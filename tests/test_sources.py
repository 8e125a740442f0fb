"""Readers of files kept by earlier versions of the workload."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from sectorflow.plans import market
from sectorflow.sources import history
from sectorflow.sources.history import read_legacy_bar_files, read_symbol_csvs, write_symbol_csvs
from sectorflow.sources.tables import BAR_VALUES
from tests.compare import rows_of

COLS = ["symbol", "interval", "date", *BAR_VALUES]


def test_legacy_bar_files_read_back_exactly(spark, small_dir, scratch_dir):
    bars = market.latest_fetch_bars(spark, small_dir)
    stocks = market.symbols_of_kind(spark, small_dir, "stock").orderBy("symbol").limit(3)
    rates = market.symbols_of_kind(spark, small_dir, "yield").orderBy("symbol").limit(1)
    picked = bars.join(stocks.unionByName(rates), "symbol", "left_semi").toPandas()
    rate_symbols = set(rates.toPandas()["symbol"])
    expected = []
    for symbol, g in picked.groupby("symbol"):
        g = g.sort_values("date")
        out = pd.DataFrame({"Date": pd.to_datetime(g["date"]).dt.strftime("%Y-%m-%d"),
                            "Open": g["open"], "High": g["high"], "Low": g["low"],
                            "Close": g["close"], "Adj Close": g["adj_close"],
                            "Volume": g["volume"]})
        if symbol in rate_symbols:
            out = out.drop(columns=["Adj Close"])
        os.makedirs(os.path.join(scratch_dir, "1d"), exist_ok=True)
        out.to_csv(os.path.join(scratch_dir, "1d", f"{symbol}.csv"), index=False)
        exp = g.assign(interval="1d")
        if symbol in rate_symbols:
            exp = exp.assign(adj_close=None)
        expected.append(exp)
    want = pd.concat(expected)
    got = read_legacy_bar_files(spark, scratch_dir).toPandas()
    assert len(got) == len(want) > 0
    assert rows_of(got, COLS) == rows_of(want, COLS)


def test_legacy_bar_file_with_gaps_and_float_counts(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "1d"))
    # Made-up file as pandas writes it when a count column has a gap.
    with open(os.path.join(scratch_dir, "1d", "1301.csv"), "w", encoding="utf-8") as fh:
        fh.write("Date,Open,High,Low,Close,Adj Close,Volume\n"
                 "2024-01-04,10.0,11.0,9.5,10.5,10.4,1200.0\n"
                 "2024-01-05,10.5,,10.1,10.2,,\n")
    got = read_legacy_bar_files(spark, scratch_dir).orderBy("date").collect()
    assert [(r.symbol, r.interval, str(r.date), r.high, r.adj_close, r.volume) for r in got] == [
        ("1301", "1d", "2024-01-04", 11.0, 10.4, 1200),
        ("1301", "1d", "2024-01-05", None, None, None)]


def test_legacy_bar_file_of_unknown_layout_fails(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "1d"))
    with open(os.path.join(scratch_dir, "1d", "X.csv"), "w", encoding="utf-8") as fh:
        fh.write("Date,Close\n2024-01-04,1\n")
    with pytest.raises(Exception, match="unknown bar file layout"):
        read_legacy_bar_files(spark, scratch_dir).collect()


def test_exported_files_are_named_by_symbol(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "export")
    rows = [(s, dt.date(2024, 1, d), 0.1 + 0.2, None, 1e-300, 1.0, 2.0, None if d == 4 else 2**60 + 1) for s in ("1301", "0010", "^A+B C=1%") for d in (5, 4)]
    bars = spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, close double, adj_close double, volume long")
    write_symbol_csvs(bars, folder)
    files = [name for name in os.listdir(folder) if name.endswith(".csv") and not name.startswith(".")]
    assert len(files) == 3 and {"1301.csv", "0010.csv"} < set(files)
    with open(os.path.join(folder, "1301.csv"), encoding="utf-8") as fh:
        assert fh.readline() == "Date,Open,High,Low,Close,Adj Close,Volume\n" and fh.readline().startswith("2024-01-04,")
    assert sorted(tuple(r) for r in read_symbol_csvs(spark, folder).where("volume is not null").collect()) == sorted(r for r in rows if r[-1])
    assert read_symbol_csvs(spark, folder).count() == len(rows)
    with pytest.raises(FileExistsError):
        write_symbol_csvs(bars, folder)


def test_exported_files_are_those_of_the_csv_writer(spark, scratch_dir):
    odd = [float("nan"), float("inf"), -0.0, 1e-300, 0.1 + 0.2, None]
    rows = [(s, dt.date(2024, 1, d + 1), v, None, 1e22, v, v, None if d else -2**62) for s in ("1301", "^A+B C=1%{x}") for d, v in enumerate(odd)]
    bars = spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, close double, adj_close double, volume long")
    write_symbol_csvs(bars, f"{scratch_dir}/named")
    os.mkdir(f"{scratch_dir}/renamed")
    columns = [f"{c} as `{name}`" for c, name in zip(["date", *BAR_VALUES], history.CSV_HEADER)]
    history._write_and_rename(bars.selectExpr("symbol", *columns).repartition("symbol").sortWithinPartitions("symbol", "Date"), f"{scratch_dir}/renamed")

    def files(name: str) -> dict[str, bytes]:
        return {f.name: open(f, "rb").read() for f in os.scandir(f"{scratch_dir}/{name}") if not f.name.startswith(".")}

    assert len(files("named")) == 2 and files("named") == files("renamed")


def test_a_store_of_many_symbols_is_listed_in_few_tasks(spark, scratch_dir):
    rows = spark.range(200).selectExpr("cast(id as string) symbol", "'t' ticker", "date'2024-01-04' date", "1d open")
    rows.repartition(2, "symbol").write.partitionBy("symbol").parquet(f"{scratch_dir}/store")
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        stored = history.read_store(spark, f"{scratch_dir}/store")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(i) for job in status.getJobIdsForGroup("listing") for i in status.getJobInfo(job).stageIds]
    assert 0 < sum(stage.numTasks for stage in stages) <= 4 * spark.sparkContext.defaultParallelism
    assert stored.count() == 200
