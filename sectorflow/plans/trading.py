"""Trade-day jobs: margin type, sizing, entry, stop, cancel and close order tables.

They derive tables from tables for any number of dates at once; nothing is
sent to a broker.  Lots are keyed by ``(date, symbol)`` and numbered by
``lot_seq``; every window below is partitioned by that key or by date, so a
partition holds one day's lots of one symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.functions import exprs
from sectorflow.functions.exprs import ACCEPTED, BUY, LONG, SELL, SHORT, venue_code
from sectorflow.plans import market
from sectorflow.session import work_dir
from sectorflow.sources import broker
from sectorflow.sources.appended import append_history, stored_run, write_per_date
from sectorflow.sources.tables import read_table

BASE_AMOUNT = 500000.0
ONE_LOT_SHARE = 0.9
STOP_LIMIT = 0.005
CLOSE_MARKUP = 0.02
MOVER_PCT = 10.0
ENTRY_TIME = "08:59:30"

# Order row constants: kind, order type, price type, condition.
ENTRY = dict(kind=1, order_type=0, price_type=0, condition=3)
STOP = dict(kind=2, order_type=2, condition=1)
CANCEL_KIND = 3
CLOSE = dict(kind=2, order_type=0, price_type=0, condition=4)

ENTRY_COLUMNS = ["date", "etf", "slot", "symbol", "side", "margin_type", "quantity", "amount",
                 "order_id", "kind", "order_type", "price_type", "condition", "stop_flag"]
STOP_COLUMNS = ["date", "order_id", "symbol", "lot_seq", "quantity", "side", "trigger",
                "stop_price", "margin_type", "venue", "kind", "order_number", "unmatched"]
CANCEL_COLUMNS = ["date", "order_id", "cancel_order_id", "symbol", "kind", "order_number"]
CLOSE_COLUMNS = ["date", "order_id", "symbol", "lot_seq", "quantity", "side", "close_price",
                 "margin_type", "kind", "condition"]

# Lots are numbered by lot_seq; a read-back can repeat a lot_seq, so the
# remaining fields break ties and keep numbering deterministic.
LOT_ORDER = ("lot_seq", "entry_price", "quantity", "market_price", "venue", "direction")


def _lot_order():
    return [F.col(c).asc_nulls_last() for c in LOT_ORDER]


# ------------------------------------------------------------ broker tables

def broker_positions(spark: SparkSession, root: str) -> DataFrame:
    """Typed open-lot snapshots, placeholders dropped."""
    return broker.positions(read_table(spark, root, "position_snapshots"))


def broker_acks(spark: SparkSession, root: str) -> DataFrame:
    """Typed acknowledgements, placeholders dropped."""
    return broker.acks(read_table(spark, root, "order_acks"))


def trade_days(spark: SparkSession, root: str) -> DataFrame:
    """The dates on which something was picked, acknowledged or held: those that the order jobs cover."""
    dates = [read_table(spark, root, name).select("date") for name in ("pick_sheet", "order_acks", "position_snapshots")]
    return dates[0].union(dates[1]).union(dates[2]).distinct()


def snap_to_tick(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct market price of the open lots and its tick-grid price."""
    prices = (broker_positions(spark, root).select(F.col("market_price").alias("price"))
              .where(F.col("price").isNotNull()).distinct())
    return prices.select("price", exprs.snap_to_tick("price").alias("tick_price"))


# ------------------------------------------------------------ entry orders

def combined_eligibility(eligibility: DataFrame) -> DataFrame:
    """One answer per (date, symbol): a flag is false if any lookup said false,
    else null if any was null; shortable is the smallest answer, lot size too."""
    def flag(c):
        return (F.when(F.sum(F.when(F.col(c) == F.lit(False), 1).otherwise(0)) > 0, F.lit(False))
                 .when(F.count(F.lit(1)) > F.count(c), F.lit(None).cast("boolean"))
                 .otherwise(F.lit(True)).alias(c))
    return eligibility.groupBy("date", "symbol").agg(
        F.min("lot_size").alias("lot_size"), F.min("shortable").alias("shortable"),
        *[flag(c) for c in ("std_buy", "std_sell", "day_buy", "day_sell")])


def margin_type(picks: DataFrame, elig: DataFrame) -> DataFrame:
    """Day margin (4), standard margin (1) or none for each pick."""
    p = picks.join(elig, ["date", "symbol"], "left")
    buy = (F.when(F.col("day_buy"), F.lit(4))
           .when(F.col("day_buy").isNull(), F.lit(None))
           .when(F.col("std_buy"), F.lit(1)))
    sell = (F.when(F.col("day_sell") & (F.col("shortable") > 0), F.lit(4))
            .when(F.col("std_sell"), F.lit(1)))
    mt = F.when(F.col("side") == BUY, buy).when(F.col("side") == SELL, sell)
    return p.withColumn("margin_type", mt.cast("int"))


def assign_margin_type(spark: SparkSession, root: str) -> DataFrame:
    picks = read_table(spark, root, "pick_sheet")
    elig = combined_eligibility(read_table(spark, root, "eligibility"))
    return margin_type(picks, elig).select(
        "date", "etf", "slot", "symbol", "side", "margin_type", "lot_size", "shortable")


def latest_close_asof(bars: DataFrame, picks: DataFrame) -> DataFrame:
    """For each distinct (symbol, date) of ``picks``, the latest non-null close on
    or before that date.  Picks and bars are interleaved per symbol in date
    order (a bar before a pick of the same date) and each pick carries the
    last close forward: one sort per symbol, no range join."""
    keys = picks.select("symbol", "date").distinct()
    closes = (bars.join(keys.select("symbol").distinct(), "symbol", "left_semi")
              .where(F.col("close").isNotNull())
              .select("symbol", "date", "close", F.lit(0).alias("_kind")))
    asks = keys.select("symbol", "date", F.lit(None).cast("double").alias("close"),
                       F.lit(1).alias("_kind"))
    w = (Window.partitionBy("symbol").orderBy("date", "_kind")
         .rowsBetween(Window.unboundedPreceding, 0))
    both = closes.unionByName(asks).withColumn("last_close", F.last("close", ignorenulls=True).over(w))
    return both.where(F.col("_kind") == 1).select("symbol", "date", "last_close")


def size_entries(priced: DataFrame, base: float = BASE_AMOUNT) -> DataFrame:
    """Quantity and amount of each entry, then the short cap."""
    m = F.col("last_close") * F.col("lot_size")
    lots = F.rint(F.try_divide(F.lit(base), m))
    qty = F.when(m >= ONE_LOT_SHARE * base, F.col("lot_size")) \
        .otherwise(F.col("lot_size") * lots).cast("bigint")
    sized = priced.withColumn("quantity", qty).withColumn(
        "amount", F.col("quantity") * F.col("last_close"))
    over = ((F.col("side") == SELL) & (F.col("margin_type") == 4)
            & (F.col("quantity") > F.col("shortable")))
    move = over & F.coalesce(F.col("std_sell"), F.lit(False))
    return sized.select(
        "*",
        F.when(move, F.lit(1)).otherwise(F.col("margin_type")).cast("int").alias("_mt"),
        F.when(over & ~move, F.col("shortable")).otherwise(F.col("quantity")).alias("_q"),
    ).drop("margin_type", "quantity").withColumnsRenamed({"_mt": "margin_type", "_q": "quantity"})


def entry_orders_of(spark: SparkSession, root: str) -> DataFrame:
    """Entry order rows of every pick (not written; the entry job stores them)."""
    picks = read_table(spark, root, "pick_sheet")
    elig = combined_eligibility(read_table(spark, root, "eligibility"))
    with_mt = margin_type(picks, elig)
    closes = latest_close_asof(market.latest_fetch_bars(spark, root), picks)
    priced = with_mt.join(closes, ["symbol", "date"]).where(F.col("last_close").isNotNull())
    sized = size_entries(priced)
    return sized.select(
        "date", "etf", "slot", "symbol", "side", "margin_type", "quantity", "amount",
        (F.col("symbol").cast("bigint") * 10).alias("order_id"),
        *[F.lit(v).cast("int").alias(k) for k, v in ENTRY.items()],
        F.lit(0).cast("int").alias("stop_flag"))


def entry_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trade-day entry job: each pick sized to about 500,000 as a market-on-open order row.

    Writes, one table per date under ``out`` (or a new folder under the
    checkpoint root): ``orders`` (the entry rows), ``reconciled`` (the rows
    with the broker's acknowledgement flags) and ``summary`` (per side).
    Returns the stored entry rows.
    """
    base = out or work_dir(spark, "entry_orders")
    days = trade_days(spark, root)
    stored = write_per_date(entry_orders_of(spark, root), f"{base}/orders", days).select(*ENTRY_COLUMNS)
    reconciled = write_per_date(reconcile(stored, broker_acks(spark, root)), f"{base}/reconciled", days)
    write_per_date(summarize_orders(reconciled), f"{base}/summary", days)
    return stored


def reconcile(orders: DataFrame, acks: DataFrame) -> DataFrame:
    """Accepted (stop_flag 0) when any acknowledgement of the id is exactly accepted, else 2."""
    accepted = (acks.where(F.col("status") == ACCEPTED)
                .select("date", "order_id", F.lit(True).alias("_ok")).distinct())
    return orders.join(accepted, ["date", "order_id"], "left").select(
        "date", "etf", "slot", "symbol", "side", "order_id", "amount", "margin_type",
        F.when(F.col("_ok"), F.lit(0)).otherwise(F.lit(2)).cast("int").alias("stop_flag"),
        F.lit(1).cast("int").alias("ordered_flag"))


def reconcile_acks(spark: SparkSession, root: str) -> DataFrame:
    return reconcile(entry_orders_of(spark, root), broker_acks(spark, root))


def summarize_orders(reconciled: DataFrame) -> DataFrame:
    """Per date and side: accepted count and amount in 10,000s, failed codes."""
    ok = F.col("stop_flag") == 0
    failed = F.col("stop_flag") == 2
    per_side = reconciled.groupBy("date", "side").agg(
        F.count_if(ok).alias("n_accepted"),
        F.rint(F.coalesce(F.sum(F.when(ok, F.col("amount"))), F.lit(0.0)) / 10000)
         .cast("bigint").alias("amount_10k"),
        F.count_if(failed).alias("n_failed"),
        F.sort_array(F.collect_list(F.when(failed, F.col("symbol").cast("bigint"))))
         .alias("failed_codes"))
    day_ok = Window.partitionBy("date")
    return per_side.withColumn("all_accepted", F.sum("n_failed").over(day_ok) == 0)


def order_summary(spark: SparkSession, root: str) -> DataFrame:
    return summarize_orders(reconcile_acks(spark, root))


def unprotected(reconciled: DataFrame, lots: DataFrame) -> DataFrame:
    held = lots.select("date", "symbol").distinct().withColumn("has_position", F.lit(True))
    r = reconciled.join(held, ["date", "symbol"], "left").withColumn(
        "has_position", F.coalesce("has_position", F.lit(False)))
    return r.select(
        "date", "etf", "slot", "symbol", "stop_flag", "has_position",
        F.when((F.col("stop_flag") == 0) & F.col("has_position"), F.lit(1))
         .otherwise(F.col("stop_flag")).cast("int").alias("new_stop_flag"))


def unprotected_positions(spark: SparkSession, root: str) -> DataFrame:
    """Accepted entries whose position appeared, moving to stop_flag 1."""
    return unprotected(reconcile_acks(spark, root), broker_positions(spark, root))


# ------------------------------------------------------------ stops, cancels, closes

def first_snapshot_lots(lots: DataFrame) -> DataFrame:
    """Lots of the earliest snapshot of each (date, symbol)."""
    w = Window.partitionBy("date", "symbol")
    return (lots.withColumn("_first", F.min("snapshot_ts").over(w))
            .where(F.col("snapshot_ts") == F.col("_first")).drop("_first"))


def last_snapshot_lots(lots: DataFrame) -> DataFrame:
    """Lots of the latest snapshot of each date.

    The latest times are one row per date, so the lots of a single date stay spread over tasks.
    """
    last = lots.groupBy(F.col("date").alias("_date")).agg(F.max("snapshot_ts").alias("_last"))
    return lots.join(F.broadcast(last), F.col("date").eqNullSafe(F.col("_date"))
                     & (F.col("snapshot_ts") == F.col("_last")), "left_semi")


def number_lots(lots: DataFrame, single: int, multi: int) -> DataFrame:
    """Order id per lot: ``code*10 + single`` for a lone lot, else
    ``code*100 + multi + i`` with ``i`` from 0 in ``lot_seq`` order."""
    key = Window.partitionBy("date", "symbol")
    i = F.row_number().over(key.orderBy(*_lot_order())) - 1
    n = F.count(F.lit(1)).over(key)
    oid = F.when(n == 1, F.col("code") * 10 + single).otherwise(F.col("code") * 100 + multi + i)
    return lots.withColumn("order_id", oid.cast("bigint"))


def stops_for(accepted: DataFrame, lots: DataFrame, limit: float = STOP_LIMIT) -> DataFrame:
    """Stop rows for the first-snapshot lots of accepted entries.

    Every lot takes the first lot's direction and entry price.
    """
    entries = (accepted.where(F.col("stop_flag") == 0)
               .groupBy("date", "symbol").agg(F.min("margin_type").alias("margin_type")))
    first = first_snapshot_lots(lots).join(entries, ["date", "symbol"])
    key = Window.partitionBy("date", "symbol").orderBy(*_lot_order())
    lead = F.first(F.struct("direction", "entry_price")).over(
        key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    numbered = number_lots(first, 1, 11).withColumn("_lead", lead)
    is_long = F.col("_lead.direction") == LONG
    e = F.col("_lead.entry_price")
    return numbered.select(
        "date", "order_id", "symbol", "lot_seq", "quantity",
        F.when(is_long, F.lit(SELL)).otherwise(F.lit(BUY)).cast("int").alias("side"),
        F.when(is_long, F.lit(2)).otherwise(F.lit(1)).cast("int").alias("trigger"),
        exprs.snap_to_tick(F.when(is_long, e * (1 - limit)).otherwise(e * (1 + limit)))
        .alias("stop_price"),
        "margin_type", venue_code("venue").alias("venue"),
        F.lit(STOP["kind"]).cast("int").alias("kind"))


def attach_order_numbers(stops: DataFrame, acks: DataFrame) -> DataFrame:
    """The broker order number of each stop: smallest-seq ack with a number."""
    numbers = (acks.where(F.col("order_number").isNotNull())
               .groupBy("date", "order_id")
               .agg(F.min_by("order_number", "seq").alias("order_number")))
    return (stops.join(numbers, ["date", "order_id"], "left")
            .withColumn("unmatched", F.col("order_number").isNull()))


def stop_rows(spark: SparkSession, root: str, reconciled: DataFrame | None = None) -> DataFrame:
    """One protective stop per open lot of accepted entries, with broker numbers.

    ``reconciled`` are the entries with their acknowledgement flags, if the caller has them already.
    """
    stops = stops_for(reconcile_acks(spark, root) if reconciled is None else reconciled, broker_positions(spark, root))
    return attach_order_numbers(stops, broker_acks(spark, root)).select(*STOP_COLUMNS)


def protected_entries(reconciled: DataFrame, stops: DataFrame) -> DataFrame:
    """Entry rows with stop_flag moved from 0 to 1 where their symbol got stops that day."""
    given = stops.select("date", "symbol", F.lit(True).alias("_stopped")).distinct()
    flag = F.when((F.col("stop_flag") == 0) & F.col("_stopped").isNotNull(), F.lit(1)) \
        .otherwise(F.col("stop_flag")).cast("int")
    return (reconciled.join(given, ["date", "symbol"], "left")
            .select(*[flag.alias(c) if c == "stop_flag" else F.col(c) for c in reconciled.columns]))


def stop_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stop-loss job: the stops of every open lot of accepted entries.

    Writes, one table per date under ``out`` (or a new folder under the
    checkpoint root): ``stops`` (the stop ledger, stop rows only),
    ``orders`` (the entry rows with stop_flag 1 where stops were placed) and
    ``unmatched`` (stop ids the broker returned no order number for).
    Returns the stored stop ledger.
    """
    base = out or work_dir(spark, "stop_orders")
    days = trade_days(spark, root)
    reconciled = stored_run(reconcile_acks(spark, root), "reconciled")
    stops = write_per_date(stop_rows(spark, root, reconciled), f"{base}/stops", days).select(*STOP_COLUMNS)
    write_per_date(protected_entries(reconciled, stops), f"{base}/orders", days)
    write_per_date(stops.where(F.col("unmatched")).select("date", "order_id", "symbol"),
                   f"{base}/unmatched", days)
    return stops


def cancels_for(stops: DataFrame, lots: DataFrame) -> DataFrame:
    held = last_snapshot_lots(lots).select("date", "symbol").distinct()
    return stops.join(held, ["date", "symbol"], "left_semi").select(
        "date", "order_id", (F.col("order_id") + 1).alias("cancel_order_id"), "symbol",
        F.lit(CANCEL_KIND).cast("int").alias("kind"), "order_number")


def cancel_orders(spark: SparkSession, root: str, out: str | None = None, ledger: str | None = None) -> DataFrame:
    """End-of-day job: cancels of the stops of symbols still held at the day's last snapshot.

    The stops are those of the first lots, or all of a stored stop ``ledger``.  The cancel table is
    written per date under ``out`` (or a new folder under the checkpoint root) and returned as stored.
    """
    path = out or work_dir(spark, "cancel_orders")
    stops = spark.read.parquet(ledger) if ledger else stop_rows(spark, root)
    cancels = cancels_for(stops, broker_positions(spark, root))
    return write_per_date(cancels, path, trade_days(spark, root)).select(*CANCEL_COLUMNS)


def closes_for(lots: DataFrame, entries: DataFrame, markup: float = CLOSE_MARKUP) -> DataFrame:
    last = number_lots(last_snapshot_lots(lots), 3, 31)
    mt = entries.groupBy("date", "symbol").agg(F.min("margin_type").alias("margin_type"))
    is_long = F.col("direction") == LONG
    is_short = F.col("direction") == SHORT
    mp = F.col("market_price")
    return last.join(mt, ["date", "symbol"], "left").select(
        "date", "order_id", "symbol", "lot_seq", "quantity",
        F.when(is_long, F.lit(SELL)).otherwise(F.lit(BUY)).cast("int").alias("side"),
        exprs.snap_to_tick(F.when(is_long, mp * (1 + markup))
                          .when(is_short, mp * (1 - markup))).alias("close_price"),
        "margin_type", F.lit(CLOSE["kind"]).cast("int").alias("kind"),
        F.lit(CLOSE["condition"]).cast("int").alias("condition"),
        venue_code("venue").alias("venue"))


def close_rows(spark: SparkSession, root: str) -> DataFrame:
    """One opposite-side market-on-close order per open lot, with its venue code."""
    return closes_for(broker_positions(spark, root), entry_orders_of(spark, root))


def close_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """End-of-day job: one opposite-side market-on-close order per open lot.

    The rows, with order and price type and the venue code, are appended to
    the close history under ``out`` (or a new folder under the checkpoint
    root); the history keeps every run.  Returns this run's rows.
    """
    path = out or work_dir(spark, "close_history")
    rows = stored_run(close_rows(spark, root), "closes")
    append_history(rows.select(*CLOSE_COLUMNS, "venue",
                               *[F.lit(CLOSE[k]).cast("int").alias(k)
                                 for k in ("order_type", "price_type")]), path)
    return rows.select(*CLOSE_COLUMNS)


def movers(lots: DataFrame, pct: float = MOVER_PCT) -> DataFrame:
    last = last_snapshot_lots(lots)
    return last.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_lots"),
        F.count_if((F.col("direction") == LONG) & (F.col("change_pct") > pct)).alias("n_long_up"),
        F.count_if((F.col("direction") == SHORT) & (F.col("change_pct") < -pct)).alias("n_short_down"))


def large_mover_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per date: open lots, long lots up more than 10% and short lots down more than 10%."""
    return movers(broker_positions(spark, root))


def review(entries: DataFrame, lots: DataFrame) -> DataFrame:
    """Accepted ``entries`` against the ``lots`` held at the day's end, one row per (date, symbol, side).

    Rows found on one side only stay: nothing held is unfilled, nothing ordered unexpected.
    """
    key = ["date", "symbol", "side"]
    ordered = entries.groupBy(*key).agg(F.sum("quantity").alias("ordered"))
    side = F.when(F.col("direction") == LONG, F.lit(BUY)).when(F.col("direction") == SHORT, F.lit(SELL)).cast("int")
    lots = lots.distinct().withColumn("side", side).where("side is not null and quantity is not null")
    q, entry, gain = F.col("quantity"), F.col("entry_price"), F.col("market_price") - F.col("entry_price")
    held = lots.groupBy(*key).agg(
        F.sum("quantity").alias("held"),
        F.try_divide(F.sum(q * entry), F.sum(F.when(entry.isNotNull(), q))).alias("entry_price"),
        F.sum(q * F.when(F.col("side") == BUY, gain).otherwise(-gain)).alias("profit"))
    both = ordered.join(held, key, "full")
    status = (F.when(F.coalesce("ordered", F.lit(0)) == 0, F.lit("unexpected"))
              .when(F.coalesce("held", F.lit(0)) == 0, F.lit("unfilled"))
              .when(F.col("held") < F.col("ordered"), F.lit("partial"))
              .when(F.col("held") == F.col("ordered"), F.lit("filled")).otherwise(F.lit("excess")))
    return both.select(*key, F.coalesce("ordered", F.lit(0)).alias("ordered"), F.coalesce("held", F.lit(0)).alias("held"),
                       status.alias("status"), "entry_price", "profit")


def execution_review(spark: SparkSession, root: str) -> DataFrame:
    """End-of-day job: what was ordered and accepted against what the broker holds, with its profit."""
    accepted = broker_acks(spark, root).where(F.col("status") == ACCEPTED)
    entries = entry_orders_of(spark, root).join(accepted, ["date", "order_id"], "left_semi")
    return review(entries, last_snapshot_lots(broker_positions(spark, root)))


# ------------------------------------------------------------ readiness

GATE_SERIES = ("BMKIDX", "WIDX", "EUIDX")


def readiness_gate(spark: SparkSession, root: str) -> DataFrame:
    """For each day after a pick date: closed, stale or ready.

    The latest dates strictly before each day are running maxima over the
    days, computed with one date-ordered pass over days unioned with the
    (bounded, one row per date) bar and pick dates of the four sources.
    """
    picks = read_table(spark, root, "pick_sheet").select("date").distinct()
    span = picks.agg(F.date_add(F.min("date"), 1).alias("lo"), F.date_add(F.max("date"), 1).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    sources = (market.series_bars(spark, root, *GATE_SERIES)
               .select(F.col("symbol").alias("src"), "date")
               .unionByName(picks.select(F.lit("picks").alias("src"), "date")).distinct())
    events = sources.select("src", F.col("date").alias("t"), F.lit(None).cast("date").alias("day"))
    asks = days.select(F.lit(None).cast("string").alias("src"), F.col("day").alias("t"), "day")
    names = list(GATE_SERIES) + ["picks"]
    w = Window.orderBy("t", F.col("day").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    u = events.unionByName(asks).select(
        "*", *[F.max(F.when(F.col("src") == n, F.col("t"))).over(w).alias(f"_l_{n}") for n in names])
    latest = u.where(F.col("day").isNotNull())
    cal = read_table(spark, root, "trading_calendar").select(
        F.col("session_date").alias("day"), F.lit(True).alias("_session"))
    lasts = [F.col(f"_l_{n}") for n in names]
    aligned = F.greatest(*lasts) == F.least(*lasts)
    complete = F.lit(True)
    for c in lasts:
        complete = complete & c.isNotNull()
    status = (F.when(F.col("_session").isNull(), F.lit("closed"))
              .when(complete & aligned, F.lit("ready")).otherwise(F.lit("stale")))
    return latest.join(cal, "day", "left").select("day", status.alias("status"))


def unfilled(accepted: DataFrame, lots: DataFrame, warn_s: int = 330, expire_s: int = 430) -> DataFrame:
    """Accepted entries without a position ``warn_s`` seconds after placement.

    Positions that appear after ``expire_s`` seconds do not count, as the order was given up by then.
    """
    placed = F.to_timestamp(F.concat(F.col("date").cast("string"), F.lit(" " + ENTRY_TIME)))
    in_time = lots.where(F.col("snapshot_ts") <= placed + F.make_interval(secs=F.lit(expire_s)))
    fills = in_time.groupBy("date", "symbol").agg(F.min("snapshot_ts").alias("filled_at"))
    o = accepted.where(F.col("stop_flag") == 0).join(fills, ["date", "symbol"], "left")
    warned = F.col("filled_at").isNull() | (F.col("filled_at") > placed + F.make_interval(secs=F.lit(warn_s)))
    return o.select("date", "order_id", "symbol", "filled_at", warned.alias("warned"),
                    F.col("filled_at").isNull().alias("expired")).where(F.col("warned")).distinct()


def unfilled_orders(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the unfilled-order report."""
    return unfilled(reconcile_acks(spark, root), broker_positions(spark, root))
