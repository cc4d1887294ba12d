"""Bar resolution, quarantine reasons and the clean set on hand-built dirty rows."""

from __future__ import annotations

from tests.builders import D, raw_frame, raw_row
from tickwork.operators import bars, rolling

DAY = D(2024, 3, 5)


def _one(spark, **change):
    base = dict(o=10.0, h=12.0, l=9.0, c=11.0, v=500.0)
    base.update(change)
    raw = raw_frame(spark, [raw_row("DDD", DAY, base["o"], base["h"], base["l"], base["c"],
                                    base["v"])])
    clean = bars.clean_bars(raw).collect()
    bad = bars.quarantined_rows(raw).collect()
    staged = rolling.staged_bars(bars.features_from_raw(raw)).collect()
    return clean, bad, staged


def test_each_bad_field_is_quarantined_with_its_reason(spark):
    cases = {
        "null_close": dict(c=None), "null_volume": dict(v=None),
        "inverted_range": dict(h=8.0), "non_positive_close": dict(c=0.0),
        "null_range": dict(h=None),
    }
    for reason, change in cases.items():
        clean, bad, staged = _one(spark, **change)
        assert not clean and not staged, reason
        assert len(bad) == 1 and reason in bad[0]["reasons"], (reason, bad)


def test_null_or_zero_open_stays_clean(spark):
    clean, bad, staged = _one(spark, o=None)
    assert len(clean) == 1 and not bad and len(staged) == 1
    assert staged[0]["intraday_range_pct"] is None and staged[0]["is_green"] is None
    clean, bad, staged = _one(spark, o=0.0)
    assert len(clean) == 1 and staged[0]["intraday_range_pct"] is None


def test_zero_volume_is_clean_but_not_staged_and_feeds_next_return(spark):
    rows = [raw_row("EEE", D(2024, 3, 5), 10.0, 11.0, 9.0, 10.0, 0.0),
            raw_row("EEE", D(2024, 3, 6), 10.0, 12.0, 9.0, 12.0, 100.0)]
    feats = bars.features_from_raw(raw_frame(spark, rows))
    staged = {r["trade_date"]: r for r in rolling.staged_bars(feats).collect()}
    assert D(2024, 3, 5) not in staged
    assert staged[D(2024, 3, 6)]["prev_close"] == 10.0


def test_undated_rows_are_quarantined_not_lost(spark):
    rows = [raw_row("FFF", None, 1.0, 2.0, 0.5, 1.5, 10.0, landing=DAY)]
    bad = bars.quarantined_rows(raw_frame(spark, rows)).collect()
    assert len(bad) == 1 and bad[0]["reasons"] == ["null_date"]


def test_latest_write_of_a_file_wins_and_repeats_count_once(spark):
    old = "2024-03-05T13:30:00"
    new = "2024-03-06T09:00:00.250000"  # made-up rewrite of the same file a day later
    rows = [
        raw_row("GGG", DAY, 10.0, 12.0, 9.0, 11.0, 500.0, stamp=old),
        raw_row("GGG", DAY, 10.0, 12.0, 9.0, 11.5, 500.0, stamp=new),
        raw_row("GGG", DAY, 10.0, 12.0, 9.0, 11.5, 500.0, stamp=new),
    ]
    raw = raw_frame(spark, rows)
    clean = bars.clean_bars(raw).collect()
    assert len(clean) == 1 and clean[0]["close"] == 11.5
    assert bars.current_rows(raw).count() == 2


def test_greatest_landing_wins_and_differing_rows_are_a_duplicate_key(spark):
    later = D(2024, 3, 8)
    rows = [
        raw_row("HHH", DAY, 10.0, 12.0, 9.0, 11.0, 500.0),
        raw_row("HHH", DAY, 10.0, 12.0, 9.0, 11.2, 500.0, landing=later, source="retry"),
        raw_row("III", DAY, 10.0, 12.0, 9.0, 11.0, 500.0),
        raw_row("III", DAY, 10.0, 12.0, 9.0, 11.4, 500.0),
    ]
    raw = raw_frame(spark, rows)
    clean = {r["symbol"]: r for r in bars.clean_bars(raw).collect()}
    assert clean["HHH"]["close"] == 11.2 and clean["HHH"]["landing_date"] == later
    bad = bars.quarantined_rows(raw).collect()
    assert sorted(r["close"] for r in bad) == [11.0, 11.4]
    assert all(r["reasons"] == ["duplicate_key"] for r in bad)


def test_clean_plus_quarantined_cover_every_bar(spark, odd_root):
    from tickwork.sources import tables
    raw = tables.raw_bars(spark, odd_root)
    classified = bars.classified_rows(raw).cache()
    keys = classified.where("trade_date IS NOT NULL").select("symbol", "trade_date").distinct()
    clean = bars.clean_from_classified(classified).select("symbol", "trade_date")
    bad = (bars.quarantine_from_classified(classified).where("trade_date IS NOT NULL")
           .select("symbol", "trade_date").distinct())
    assert clean.join(bad, ["symbol", "trade_date"]).count() == 0
    assert clean.unionByName(bad).distinct().count() == keys.count()
    classified.unpersist()


def test_nan_cells_are_quarantined_like_nulls(spark):
    rows = [raw_row("NNN", DAY, 10.0, 12.0, 9.0, float("nan"), 500.0),  # made-up NaN close
            raw_row("MMM", DAY, 10.0, 12.0, 9.0, 11.0, float("nan"))]   # made-up NaN volume
    bad = {r["symbol"]: r["reasons"] for r in
           bars.quarantined_rows(raw_frame(spark, rows)).collect()}
    assert bad == {"NNN": ["null_close"], "MMM": ["null_volume"]}
