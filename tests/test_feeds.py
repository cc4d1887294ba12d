"""Provider feeds: header normalisation, forgiving type coercion, union by name,
per-symbol fetches that cannot stop the others, and the CSV dimension."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from tests.builders import D
from tickwork.plans import jobs
from tickwork.sources.storage import Warehouse


def answers(request):
    """Made-up answers under several headings; some are no proper answers."""
    values = {"date": D(2024, 3, 5), "open": None, "high": 2.0, "low": 0.5, "close": 1.5, "volume": 10.0}
    frame = pd.DataFrame({name: [value] for name, value in values.items()})
    match request.symbol:
        case "UPPER":
            return frame.set_axis([f" {name.upper()} " for name in frame], axis=1)
        case "TWO":
            return frame.set_axis(pd.MultiIndex.from_tuples([(name.title(), "TWO.NS") for name in frame]), axis=1)
        case "INDEX":
            return frame.assign(Date=pd.Timestamp("2024-03-05")).drop(columns="date").set_index("Date")
        case "TEXT":
            return frame.assign(date="2024-03-05", close="1.5")
        case "BAD-DATE":
            return frame.assign(date="n/a")
        case "BAD-PRICE":
            return frame.assign(high="two")
        case "NO-VOLUME":
            return frame.drop(columns="volume")
        case "NOTHING":
            return None
        case "DOWN":
            raise ConnectionError("made-up network failure")
        case _:
            return frame.head(0)


def test_ingest_lands_any_heading_and_fails_only_bad_answers(spark, tmp_path):
    good, bad = ["INDEX", "TEXT", "TWO", "UPPER"], ["BAD-DATE", "BAD-PRICE", "DOWN", "EMPTY", "NO-VOLUME", "NOTHING"]
    warehouse, day, holiday = Warehouse(str(tmp_path / "wh")), D(2024, 3, 5), D(2024, 3, 8)
    requests = spark.createDataFrame([(day, symbol) for symbol in good + bad] + [(holiday, "EMPTY")], "run_date date, symbol string")
    landed, failed = jobs.ingest_universe(spark, requests, answers, "made_up", warehouse)
    rows = landed.orderBy("symbol").collect()
    assert [row.symbol for row in rows] == good
    assert {tuple(row)[2:8] for row in rows} == {(day, None, 2.0, 0.5, 1.5, 10.0)}
    assert {(row.landing_date, row.source) for row in rows} == {(day, "made_up")}
    assert dt.datetime.fromisoformat(rows[0].ingested_at)
    assert sorted((row.run_date, row.symbol) for row in failed.collect()) == [(day, symbol) for symbol in bad] + [(holiday, "EMPTY")]
    assert spark.read.parquet(warehouse.failed_fetches).count() == len(bad) + 1
    assert {row.logical_date: row.state for row in spark.read.parquet(warehouse.run_log).collect()} == {day: "success", holiday: "failed"}

    again = requests.where("symbol = 'TWO'")  # a later fetch replaces its own rows only
    assert jobs.ingest_universe(spark, again, answers, "retry", warehouse)[0].count() == 1
    stored = {row.symbol: row.source for row in jobs.read_raw_zone(spark, warehouse.compact_zone).collect()}
    assert stored == {**dict.fromkeys(good, "made_up"), "TWO": "retry"}
    with pytest.raises(jobs.GateFailed):
        jobs.ingest_universe(spark, requests.where("symbol = 'EMPTY'"), answers, "made_up", warehouse)
