"""Named read-only reports, each ``(spark, root) -> DataFrame`` over the input tables.

Date-range parameters default to the span of the data itself (landing dates
for ingest reports, list versions for the universe, holiday years for the
calendar), so a report always covers whole tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.operators import (analytics, bars, calendar, forecast, landing, quality, rolling,
                                sectors, signals, universe)
from tickwork.operators.peers import most_alike
from tickwork.plans import inputs
from tickwork.session import checkpoint_root
from tickwork.sources import tables


# ---- landing zone -------------------------------------------------------------------------

def raw_landing(spark: SparkSession, root: str) -> DataFrame:
    """The current landing zone: every row of the latest write of each file."""
    return bars.current_rows(tables.raw_bars(spark, root))


def universe_members(spark: SparkSession, root: str) -> DataFrame:
    """One row per ticker listed by each universe list version."""
    return universe.universe_members(tables.universe_lists(spark, root))


def universe_on_date(spark: SparkSession, root: str, start: dt.date | None = None,
                     end: dt.date | None = None) -> DataFrame:
    """Symbols the ingester must fetch on each Monday-Friday run date."""
    lists = tables.universe_lists(spark, root)
    if start is None or end is None:
        start, end = inputs.universe_bounds(lists)
    return universe.universe_on_date(lists, start, end)


def _landing_range(spark, root, start, end):
    if start is None or end is None:
        start, end = inputs.landing_bounds(tables.raw_bars(spark, root))
    return start, end


def ingest_coverage(spark: SparkSession, root: str, start: dt.date | None = None,
                    end: dt.date | None = None) -> DataFrame:
    """Expected symbols that landed or failed per run date, plus unrequested landings."""
    start, end = _landing_range(spark, root, start, end)
    expected = inputs.expected_symbols(spark, root, start, end)
    return universe.ingest_coverage(expected, tables.raw_bars(spark, root), start, end)


def raw_audit(spark: SparkSession, root: str, start: dt.date | None = None,
              end: dt.date | None = None) -> DataFrame:
    """Audit issues of each expected landing file; reports, never blocks."""
    start, end = _landing_range(spark, root, start, end)
    expected = inputs.expected_symbols(spark, root, start, end)
    return quality.raw_audit(expected, tables.raw_bars(spark, root))


def run_summary(spark: SparkSession, root: str, start: dt.date | None = None,
                end: dt.date | None = None) -> DataFrame:
    """Per run date: symbols landed and failed, failed names, audit issues."""
    start, end = _landing_range(spark, root, start, end)
    raw = tables.raw_bars(spark, root)
    expected = inputs.expected_symbols(spark, root, start, end)
    coverage = universe.ingest_coverage(expected, raw, start, end)
    audit = quality.raw_audit(expected, raw)
    return quality.run_summary(coverage, audit)


def non_trading_day_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars dated on a weekend or an exchange holiday."""
    resolved = bars.resolved_bars(tables.raw_bars(spark, root))
    return calendar.non_trading_day_bars(resolved, tables.holidays(spark, root))


def late_rows_by_landing(spark: SparkSession, root: str) -> DataFrame:
    """Late, undated, back-dated and rewritten data per landing date."""
    return landing.late_rows_by_landing(tables.raw_bars(spark, root))


def repeated_bar_keys(spark: SparkSession, root: str) -> DataFrame:
    """Bar keys delivered by several writes, and whether the deliveries disagree."""
    return landing.repeated_bar_keys(tables.raw_bars(spark, root))


def approx_symbols_per_landing(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct symbols and exact rows per landing date."""
    return landing.approx_symbols_per_landing(tables.raw_bars(spark, root))


# ---- bars ---------------------------------------------------------------------------------

def bar_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every bad row with all its reasons."""
    return bars.quarantined_rows(tables.raw_bars(spark, root))


def clean_bars(spark: SparkSession, root: str) -> DataFrame:
    """One clean typed bar per symbol and trading date."""
    return bars.clean_bars(tables.raw_bars(spark, root))


def bar_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-bar features with the previous close from the calendar day before only."""
    return inputs.features(spark, root, 1)


def bar_features_across_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per-bar features with the previous close from the previous clean bar."""
    return inputs.features(spark, root, None)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows per landing date and reason."""
    return quality.quarantine_summary(bar_quarantine(spark, root))


def _classified_keys(spark: SparkSession, root: str) -> DataFrame:
    """One narrow projection of the classified bars that clean and quarantine views share.

    Deriving both from the same projection keeps their plans identical below
    the split, so the bar shuffles run once and are reused.
    """
    classified = bars.classified_rows(tables.raw_bars(spark, root))
    return classified.select("symbol", "trade_date",
                             (F.size("reasons") == 0).alias("_clean"))


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Trading days missing inside each symbol's clean history."""
    keys = _classified_keys(spark, root)
    return calendar.history_gaps(keys.where("_clean").drop("_clean"),
                                 tables.holidays(spark, root),
                                 keys.where(~F.col("_clean")).drop("_clean"))


def symbol_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: life span, bars, clean and quarantined rows, missing days."""
    raw = tables.raw_bars(spark, root)
    keys = _classified_keys(spark, root)
    clean = keys.where("_clean").drop("_clean")
    quarantine = keys.where(~F.col("_clean")).drop("_clean")
    resolved = keys.where(F.col("trade_date").isNotNull())
    gaps = calendar.history_gaps(clean, tables.holidays(spark, root), quarantine)
    return quality.symbol_coverage(raw, resolved, clean, quarantine, gaps)


def trading_calendar(spark: SparkSession, root: str, start: dt.date | None = None,
                     end: dt.date | None = None) -> DataFrame:
    """Each calendar date marked trading day or not."""
    holidays = tables.holidays(spark, root)
    if start is None or end is None:
        start, end = inputs.holiday_bounds(holidays)
    return calendar.trading_calendar(holidays, start, end)


# ---- staging and rolling mart -------------------------------------------------------------

def staged_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars fit for the marts, prices renamed."""
    return inputs.staged(spark, root)


def staging_drops(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars staging drops (non-positive volume)."""
    return rolling.staging_drops(inputs.features(spark, root))


def rolling_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The rolling-metrics mart."""
    return inputs.mart(spark, root)


def _mart_columns(spark, root, *cols):
    return inputs.mart(spark, root).select("symbol", "trade_date", *cols)


def rolling_returns(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily return over the last 5 and 20 staged rows."""
    return _mart_columns(spark, root, "return_5d_avg", "return_20d_avg")


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Sample deviation of daily returns over the last 10 and 20 staged rows."""
    return _mart_columns(spark, root, "vol_10d", "vol_20d")


def rolling_volume(spark: SparkSession, root: str) -> DataFrame:
    """20-row average volume and today's volume against the 20 rows before."""
    return _mart_columns(spark, root, "avg_volume_20d", "volume_ratio_20d")


def momentum_roc(spark: SparkSession, root: str) -> DataFrame:
    """Percent change of close over 5 and 20 staged rows."""
    return _mart_columns(spark, root, "roc_5d", "roc_20d")


def drawdown_20d(spark: SparkSession, root: str) -> DataFrame:
    """Percent below the highest close of the last 20 staged rows."""
    return _mart_columns(spark, root, "drawdown_from_20d_high")


def sharpe_20d(spark: SparkSession, root: str) -> DataFrame:
    """Annualised 20-row Sharpe ratio."""
    return _mart_columns(spark, root, "sharpe_20d")


def regime_labels(spark: SparkSession, root: str) -> DataFrame:
    """Volatility regime and trend label per staged bar."""
    return _mart_columns(spark, root, "vol_regime", "trend_label")


def latest_risk_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The ten most recent risk rows of the mart."""
    return rolling.latest_risk_snapshot(inputs.mart(spark, root))


def mart_preview(spark: SparkSession, root: str) -> DataFrame:
    """Five rows of the mart for a quick look."""
    return rolling.mart_preview(inputs.mart(spark, root))


def market_breadth_daily(spark: SparkSession, root: str) -> DataFrame:
    """Advancers, decliners and unchanged symbols per trade date."""
    return analytics.market_breadth_daily(inputs.staged(spark, root))


def top_movers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Five best and five worst daily returns per trade date."""
    return analytics.top_movers_daily(inputs.staged(spark, root))


def regime_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Bars where a symbol's volatility regime changes."""
    return analytics.regime_transitions(inputs.mart(spark, root))


def trend_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of rows with the same trend label."""
    return analytics.trend_streaks(inputs.mart(spark, root))


def max_drawdown_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Deepest 20-row drawdown per symbol and its first date."""
    return analytics.max_drawdown_by_symbol(inputs.mart(spark, root))


def monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    """Compounded monthly return per symbol."""
    return analytics.monthly_returns(inputs.staged(spark, root))


def weekly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Weekly bars resampled from staged daily bars."""
    return analytics.weekly_bars(inputs.staged(spark, root))


def symbol_return_stats(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of each symbol's daily returns."""
    return analytics.symbol_return_stats(inputs.staged(spark, root))


def regime_distribution_daily(spark: SparkSession, root: str) -> DataFrame:
    """Symbols per volatility regime and trend label per day."""
    return analytics.regime_distribution_daily(inputs.mart(spark, root))


def volume_surge_events(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Bars trading at least k times their prior 20-row average volume."""
    return analytics.volume_surge_events(inputs.mart(spark, root), k)


def gap_events(spark: SparkSession, root: str, g: float = 5.0) -> DataFrame:
    """Bars opening at least g percent away from the previous close."""
    return analytics.gap_events(inputs.staged(spark, root), g)


def beta_20d(spark: SparkSession, root: str) -> DataFrame:
    """20-row beta of each symbol to the equal-weight market return."""
    return analytics.beta_20d(inputs.staged(spark, root))


def return_quantiles_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate cross-sectional return quantiles per day."""
    return analytics.return_quantiles_daily(inputs.staged(spark, root))


# ---- sectors ------------------------------------------------------------------------------

def symbol_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The sector dimension with symbols listed more than once flagged."""
    return sectors.symbol_dimension(tables.symbol_meta(spark, root))


def sector_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Staged bars with sector and size bucket."""
    return inputs.enriched(spark, root)


def sector_performance(spark: SparkSession, root: str) -> DataFrame:
    """The sector mart."""
    return inputs.sector_mart(spark, root)


def sector_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Sectors from best to worst return per day."""
    return sectors.sector_leaderboard(inputs.sector_mart(spark, root))


def sector_rank_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each sector's rank move against its previous day."""
    return sectors.sector_rank_changes(inputs.sector_mart(spark, root))


def unmapped_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Traded symbols missing from the dimension."""
    return sectors.unmapped_symbols(inputs.staged(spark, root), tables.symbol_meta(spark, root))


def sector_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Sector names that differ only in case or surrounding spaces."""
    return sectors.sector_name_variants(tables.symbol_meta(spark, root))


def relative_strength_vs_sector(spark: SparkSession, root: str) -> DataFrame:
    """Each bar's return against its sector's mean that day."""
    enriched = inputs.enriched(spark, root)
    return sectors.relative_strength(enriched, sectors.sector_performance(enriched))


def liquidity_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Top three symbols by dollar volume per day and sector."""
    return sectors.liquidity_leaders(inputs.enriched(spark, root))


def risk_snapshot_by_sector(spark: SparkSession, root: str) -> DataFrame:
    """Symbols per volatility regime on their latest mart row, per sector."""
    return sectors.risk_snapshot_by_sector(inputs.mart(spark, root),
                                           tables.symbol_meta(spark, root))


def sector_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sector and month: compounded return, breadth, days."""
    return sectors.sector_monthly_summary(inputs.sector_mart(spark, root))


def sector_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise correlation of daily sector returns."""
    return sectors.sector_return_correlation(inputs.sector_mart(spark, root))


def dollar_volume_median_by_sector(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median dollar volume per sector and month."""
    return sectors.dollar_volume_median(inputs.enriched(spark, root))


def history_as_of(spark: SparkSession, root: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """History as it stood at a write time; by default ninety days before the newest landing."""
    raw = tables.raw_bars(spark, root)
    return bars.features_from_raw(landing.written_by(raw, cutoff or inputs.default_cutoff(raw)), 1)


def row_fates(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows per landing date by what became of them."""
    return landing.row_fates(tables.raw_bars(spark, root))


def price_outliers(spark: SparkSession, root: str, factor: float = 10.0) -> DataFrame:
    """Clean bars whose close is off by a factor of ten or more."""
    return analytics.price_outliers(bars.clean_bars(tables.raw_bars(spark, root)), factor)


def regime_forecast(spark: SparkSession, root: str, split: dt.date | None = None) -> DataFrame:
    """Volatility regimes forecast 20 rows ahead; by default for the last 365 days of the mart."""
    mart = inputs.mart(spark, root)
    split = split or mart.agg(F.max("trade_date")).first()[0] - dt.timedelta(days=365)
    return forecast.regime_forecast(mart, split)


def liquid_index(spark: SparkSession, root: str, size: int = 20) -> DataFrame:
    """A market index of the most traded symbols, chosen anew each quarter."""
    clean = bars.clean_bars(tables.raw_bars(spark, root))
    return signals.liquid_index(signals.traded_returns(clean, tables.holidays(spark, root)), size)


def signal_strength(spark: SparkSession, root: str, horizon: int = 20) -> DataFrame:
    """How well each metric of the rolling mart ranks symbols by their later return, by month."""
    return signals.signal_strength(inputs.mart(spark, root), horizon)


def correlation_peers(spark: SparkSession, root: str, peers: int = 10, min_days: int = 60) -> DataFrame:
    """For each symbol, the others whose daily returns move most alike."""
    checkpoint_root(spark)
    clean = bars.clean_bars(tables.raw_bars(spark, root))
    returns = signals.traded_returns(clean, tables.holidays(spark, root))
    return most_alike(returns, peers, min_days)
