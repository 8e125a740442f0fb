"""Market-data jobs against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from sectorflow.plans import market, market_sql
from tests.compare import assert_same

CASES = [
    (market.vendor_ticker_map, market_sql.TICKER_MAP_SQL),
    (market.latest_fetch_bars, market_sql.LATEST_FETCH_BARS_SQL),
    (market.clean_bars, market_sql.CLEAN_BARS_SQL),
    (market.pct_change_returns, market_sql.PCT_CHANGE_RETURNS_SQL),
    (market.sma_deviation, market_sql.SMA_DEVIATION_SQL),
    (market.rolling_volatility, market_sql.ROLLING_VOLATILITY_SQL),
    (market.intraday_returns, market_sql.INTRADAY_RETURNS_SQL),
    (market.next_bar_label, market_sql.NEXT_BAR_LABEL_SQL),
    (market.calendar_features, market_sql.CALENDAR_FEATURES_SQL),
    (market.night_session_realign, market_sql.NIGHT_SESSION_REALIGN_SQL),
    (market.daily_turnover, market_sql.DAILY_TURNOVER_SQL),
    (market.price_cap_universe, market_sql.PRICE_CAP_UNIVERSE_SQL),
    (market.price_cap_turnover, market_sql.PRICE_CAP_TURNOVER_SQL),
    (market.liquidity_score, market_sql.LIQUIDITY_SCORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    df = job(spark, root)
    assert_same(df, root, sql, df.columns)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_model_series_cleaned_alone_equal_full_cleaning(spark, request, which):
    root = request.getfixturevalue(which)
    alone = market.model_clean_bars(spark, root)
    full = market.clean_bars(spark, root).join(
        market.model_symbols(spark, root), "symbol", "left_semi").select(*alone.columns)
    assert alone.count() > 0
    assert alone.exceptAll(full).count() == 0
    assert full.exceptAll(alone).count() == 0
