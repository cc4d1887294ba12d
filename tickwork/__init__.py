"""tickwork: daily OHLCV bar analytics as Spark DataFrame jobs.

The library lands and audits raw daily price bars, quarantines bad rows,
derives per-bar features, keeps a reloadable history, and builds two marts
(rolling per-symbol metrics and daily sector performance). Every operator is a
``DataFrame -> DataFrame`` function; only ``tickwork.sources.storage`` and
``tickwork.plans.jobs`` write data or trigger actions.
"""

__version__ = "0.1.0"
