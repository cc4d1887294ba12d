"""Storage jobs in temporary folders: reruns change nothing, other dates survive,
a range equals its dates run one at a time, and corrections ripple to the next bar."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import D, raw_frame, raw_row
from tickwork import schemas
from tickwork.plans import jobs
from tickwork.sources import storage
from tickwork.sources.storage import Warehouse

CLOCK = dt.datetime(2024, 3, 20, 12, 0, tzinfo=dt.timezone.utc)
DAYS = [D(2024, 3, 4), D(2024, 3, 5), D(2024, 3, 6), D(2024, 3, 7), D(2024, 3, 8)]


def _rows():
    """Three made-up symbols over one week, with a few dirty deliveries."""
    rows = []
    for i, day in enumerate(DAYS):
        for j, sym in enumerate(["AAA", "BBB", "CCC"]):
            c = 100.0 + i + j
            rows.append(raw_row(sym, day, c - 1, c + 2, c - 2, c, 1000.0 * (i + 1)))
    rows.append(raw_row("BBB", DAYS[2], 1.0, 1.0, 2.0, 1.0, 5.0, landing=DAYS[3]))  # inverted
    rows.append(raw_row("CCC", None, 1.0, 2.0, 0.5, 1.0, 5.0, landing=DAYS[1]))  # undated
    rows.append(raw_row("AAA", DAYS[4], 1.0, 2.0, 0.5, 1.0, 5.0))  # exact copy below
    rows.append(raw_row("AAA", DAYS[4], 1.0, 2.0, 0.5, 1.0, 5.0))
    return rows


def _history_rows(spark, warehouse):
    cols = [c for c in schemas.HISTORY_COLUMNS if c != "processed_at"]
    return sorted(tuple(r) for r in jobs.read_history(spark, warehouse).select(*cols).collect())


def _wh(tmp_path, name) -> Warehouse:
    return Warehouse(str(tmp_path / name))


def test_daily_transform_rerun_is_idempotent_and_keeps_other_dates(spark, tmp_path):
    raw = raw_frame(spark, _rows())
    wh = _wh(tmp_path, "wh")
    first, c1 = jobs.daily_transform(spark, raw, DAYS[1], wh, CLOCK)
    first_rows = sorted(map(tuple, first.collect()))
    jobs.daily_transform(spark, raw, DAYS[2], wh, CLOCK)
    again, c2 = jobs.daily_transform(spark, raw, DAYS[1], wh, CLOCK)
    assert first_rows == sorted(map(tuple, again.collect()))
    assert (c1.written, c1.rejected) == (c2.written, c2.rejected) == (3, 1)
    stored = storage.read_store(spark, wh.processed, jobs.PROCESSED_SCHEMA)
    assert stored.count() == 5  # BBB on the 6th is superseded by an inverted delivery
    quarantine = storage.read_store(spark, wh.quarantine, jobs.QUARANTINE_SCHEMA)
    assert quarantine.count() == 1


def test_daily_transform_fails_before_replacing_on_empty_day(spark, tmp_path):
    raw = raw_frame(spark, _rows())
    wh = _wh(tmp_path, "wh")
    jobs.daily_transform(spark, raw, DAYS[0], wh, CLOCK)
    with pytest.raises(jobs.GateFailed):
        jobs.daily_transform(spark, raw, D(2024, 3, 9), wh, CLOCK)
    assert storage.read_store(spark, wh.processed, jobs.PROCESSED_SCHEMA).count() == 3


def test_range_backfill_equals_daily_runs_and_reruns_change_nothing(spark, tmp_path):
    raw = raw_frame(spark, _rows())
    meta = spark.createDataFrame([("AAA", "Tech", "large_cap")], schemas.SYMBOL_META)
    ranged = _wh(tmp_path, "ranged")
    jobs.range_backfill(spark, raw, meta, DAYS[0], DAYS[-1], "run-1", ranged, CLOCK)
    first = _history_rows(spark, ranged)
    jobs.range_backfill(spark, raw, meta, DAYS[0], DAYS[-1], "run-1", ranged, CLOCK)
    assert _history_rows(spark, ranged) == first
    daily = _wh(tmp_path, "daily")
    for day in DAYS:
        processed, _ = jobs.daily_transform(spark, raw, day, daily, CLOCK)
        jobs.history_load(spark, processed, day, day, "run-1", daily)
    assert _history_rows(spark, daily) == first
    assert spark.read.parquet(ranged.rolling_mart).count() > 0
    assert spark.read.parquet(ranged.sector_mart).count() > 0


def test_history_load_empties_a_date_that_lost_its_bars(spark, tmp_path):
    wh = _wh(tmp_path, "wh")
    raw = raw_frame(spark, _rows())
    processed, _ = jobs.transform_range(spark, raw, DAYS[0], DAYS[-1], wh, CLOCK)
    jobs.history_load(spark, processed, DAYS[0], DAYS[-1], "run-1", wh)
    fewer = raw_frame(spark, [r for r in _rows() if r[2] != DAYS[3]])
    processed, _ = jobs.transform_range(spark, fewer, DAYS[0], DAYS[-1], wh, CLOCK)
    jobs.history_load(spark, processed, DAYS[0], DAYS[-1], "run-2", wh)
    dates = {r[0] for r in jobs.read_history(spark, wh).select("trade_date").collect()}
    assert DAYS[3] not in dates and DAYS[4] in dates


def test_landing_sink_replaces_only_the_rewritten_file(spark, tmp_path):
    zone = str(tmp_path / "zone")
    jobs.land_raw_files(raw_frame(spark, _rows()), zone)
    before = jobs.read_raw_zone(spark, zone).count()
    rewrite = [raw_row("AAA", DAYS[0], 5.0, 6.0, 4.0, 5.5, 10.0,
                       stamp="2024-03-05T08:00:00")]  # made-up later rewrite of one file
    jobs.land_raw_files(raw_frame(spark, rewrite), zone)
    after = jobs.read_raw_zone(spark, zone)
    assert after.count() == before
    aaa = after.where("symbol = 'AAA' AND landing_date = DATE'2024-03-04'").collect()
    assert len(aaa) == 1 and aaa[0]["close"] == 5.5


def test_compaction_keeps_rows_and_is_repeatable(spark, tmp_path):
    raw = raw_frame(spark, _rows())
    target = str(tmp_path / "compact")
    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    once = rows(jobs.compact_raw_zone(spark, raw, target))
    twice = rows(jobs.compact_raw_zone(spark, raw, target))
    from tickwork.operators import bars
    expected = rows(bars.current_rows(raw))
    assert once == twice == expected


def test_correction_updates_the_bar_and_the_next_return(spark, tmp_path):
    rows = _rows()
    revised = raw_row("AAA", DAYS[1], 100.0, 110.0, 95.0, 108.0, 2000.0, landing=DAYS[1],
                      stamp="2024-03-07T09:00:00")  # made-up late correction of one file
    cutoff = dt.datetime(2024, 3, 6, 14, 0, tzinfo=dt.timezone.utc)
    changes = {(r["symbol"], r["trade_date"]): r["change"] for r in
               jobs.history_changes(raw_frame(spark, rows + [revised]), cutoff).collect()}
    assert changes[("AAA", DAYS[1])] == "update"
    assert changes[("AAA", DAYS[2])] == "update"
    assert ("BBB", DAYS[1]) not in changes and ("AAA", DAYS[0]) not in changes
    assert changes[("AAA", DAYS[3])] == "insert"


def test_resume_redoes_failed_dates_once(spark, tmp_path):
    raw = raw_frame(spark, _rows())
    meta = spark.createDataFrame([("AAA", "Tech", "large_cap")], schemas.SYMBOL_META)
    holidays = spark.createDataFrame([(D(2024, 3, 8), "Made-up holiday")], schemas.HOLIDAYS)
    t = dt.datetime(2024, 3, 4, 13, 30)
    runs = spark.createDataFrame([
        ("scheduled__a", DAYS[0], "scheduled", "success", t, t),
        ("scheduled__b", DAYS[1], "scheduled", "failed", t, t),
        ("manual__b", DAYS[1], "manual", "success", t + dt.timedelta(hours=2), t),
        ("scheduled__c", DAYS[2], "scheduled", "failed", t, t),
    ], schemas.PIPELINE_RUNS)
    todo = {r["run_date"]: r["last_state"] for r in
            jobs.runs_to_redo(runs, holidays, raw).collect()}
    assert todo == {DAYS[2]: "failed", DAYS[3]: None}
    wh = _wh(tmp_path, "wh")
    done = {r[0] for r in jobs.resume_backfill(spark, raw, meta, runs, holidays, "resume-1",
                                               wh, CLOCK).collect()}
    assert done == {DAYS[2], DAYS[3]}
    assert {r[0] for r in jobs.read_history(spark, wh).select("trade_date").collect()} == done
    again = jobs.resume_backfill(spark, raw, meta, runs, holidays, "resume-2", wh, CLOCK)
    assert again.count() == 0


def test_date_islands_bridge_weekends_only():
    assert jobs.date_islands([D(2024, 3, 8), D(2024, 3, 11), D(2024, 3, 13)]) == [
        (D(2024, 3, 8), D(2024, 3, 11)), (D(2024, 3, 13), D(2024, 3, 13))]


def test_merge_corrections_brings_history_up_to_date(spark, tmp_path):
    rows = _rows()
    revised = raw_row("AAA", DAYS[1], 100.0, 110.0, 95.0, 108.0, 2000.0, landing=DAYS[1],
                      stamp="2024-03-09T09:00:00")  # made-up correction after the cutoff
    cutoff = dt.datetime(2024, 3, 8, 23, 0, tzinfo=dt.timezone.utc)
    meta = spark.createDataFrame([("AAA", "Tech", "large_cap")], schemas.SYMBOL_META)
    wh = _wh(tmp_path, "wh")
    jobs.range_backfill(spark, raw_frame(spark, rows), meta, DAYS[0], DAYS[-1], "run-1", wh,
                        CLOCK)
    everything = raw_frame(spark, rows + [revised])
    changes = jobs.merge_corrections(spark, everything, meta, cutoff, "fix-1", wh, CLOCK)
    assert {(r["symbol"], r["trade_date"]) for r in changes.collect()} == {
        ("AAA", DAYS[1]), ("AAA", DAYS[2])}
    from tickwork.operators import bars
    cols = [c for c in schemas.FEATURE_COLUMNS]
    expected = sorted(map(tuple, bars.features_from_raw(everything).select(*cols).collect()),
                      key=repr)
    stored = sorted(map(tuple, jobs.read_history(spark, wh).select(*cols).collect()), key=repr)
    assert stored == expected


def test_daily_run_stops_at_the_gate_when_nothing_landed(spark, tmp_path):
    raw = raw_frame(spark, _rows())
    lists = spark.createDataFrame([(1, "shard-a", D(2024, 1, 1), "AAA, BBB, CCC")],
                                  schemas.UNIVERSE_LISTS)
    meta = spark.createDataFrame([("AAA", "Tech", "large_cap")], schemas.SYMBOL_META)
    holidays = spark.createDataFrame([(D(2024, 3, 11), "Made-up holiday")], schemas.HOLIDAYS)
    wh = _wh(tmp_path, "wh")
    quiet = jobs.daily_run(spark, raw, lists, meta, holidays, D(2024, 3, 11), "run-q", wh,
                           CLOCK).first()
    assert (quiet["is_trading_day"], quiet["ingested"], quiet["failed"]) == (False, 0, 3)
    assert (quiet["gate"], quiet["loaded"]) == ("no_symbols", 0)
    busy = jobs.daily_run(spark, raw, lists, meta, holidays, DAYS[1], "run-b", wh,
                          CLOCK).first()
    assert (busy["ingested"], busy["written"], busy["gate"], busy["loaded"]) == (3, 3, "ok", 3)
    assert busy["rejected"] == 1


def test_unreadable_file_becomes_a_no_rows_issue(spark, tmp_path):
    from tickwork.operators import quality
    zone = str(tmp_path / "zone")
    jobs.land_raw_files(raw_frame(spark, _rows()[:3]), zone)
    bad_dir = tmp_path / "zone" / "landing_date=2024-03-04" / "symbol=DDD"
    bad_dir.mkdir(parents=True)
    (bad_dir / "part-0.parquet").write_bytes(b"made-up corrupt bytes, not parquet")
    raw = jobs.read_raw_zone(spark, zone, skip_unreadable=True)
    expected = spark.createDataFrame([(DAYS[0], "AAA"), (DAYS[0], "DDD")],
                                     "run_date date, symbol string")
    issues = {(r["symbol"], r["issue"]) for r in quality.raw_audit(expected, raw).collect()}
    assert issues == {("DDD", "no_rows")}


def test_views_answer_sql(spark, tmp_path):
    from tickwork.operators import bars
    history = bars.features_from_raw(raw_frame(spark, _rows()))
    meta = spark.createDataFrame([("AAA", "Tech", "large_cap")], schemas.SYMBOL_META)
    jobs.register_views(spark, history, meta)
    n = spark.sql("SELECT count(*) FROM rolling_metrics WHERE symbol = 'AAA'").first()[0]
    assert n == 4  # AAA on the 8th has two differing rows, so it is quarantined
    assert spark.sql("SELECT count(*) FROM sector_performance").first()[0] > 0


def test_audit_reports_damaged_files_and_goes_on(spark, tmp_path):
    zone = str(tmp_path / "zone")
    jobs.compact_raw_zone(spark, raw_frame(spark, _rows()), zone)
    for file in (tmp_path / "zone" / f"landing_date={DAYS[0]}").glob("*.parquet"):
        file.write_bytes(b"made-up corrupt bytes, not parquet")
    expected = spark.createDataFrame([(day, name) for day in DAYS[:2] for name in ("AAA", "ZZZ")], "run_date date, symbol string")
    issues = {tuple(row) for row in jobs.audit_stored_zone(spark, expected, zone).collect()}
    assert {row for row in issues if row[0] == DAYS[0]} == {(DAYS[0], name, "unreadable", 0) for name in ("AAA", "ZZZ")}
    assert (DAYS[1], "ZZZ", "no_rows", 0) in issues
    assert jobs.unreadable_landings(spark, zone) == [DAYS[0]]
