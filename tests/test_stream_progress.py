"""Each record of the stream's ledger equals a comparison of whole histories."""

from __future__ import annotations

from tests.builders import D, raw_frame, raw_row
from tickwork import schemas
from tickwork.operators import bars
from tickwork.streaming.progress import COMPARED, ProgressLedger

# Made-up deliveries of three write months: new bars, then a corrected, an undated and a
# late one, then a rewrite that takes back the newest bar.
MONTHS = [
    [raw_row(symbol, D(2024, 4, day), 10.0, 12.0, 9.0, 10.0 + day, 100.0) for symbol in ("AAA", "BBB") for day in (1, 2, 3)]
    + [raw_row("AAA", D(2024, 4, 30), 10.0, 12.0, 9.0, 11.0, 100.0)],
    [raw_row("AAA", D(2024, 4, 1), 10.0, 12.0, 9.0, 11.5, 100.0, landing=D(2024, 5, 2), stamp="2024-05-02T18:00:00"),
     raw_row("BBB", None, 1.0, 1.0, 1.0, 1.0, 1.0, landing=D(2024, 5, 2), stamp="2024-05-02T18:00:00")],
    [raw_row("AAA", D(2024, 4, 30), 10.0, 12.0, 9.0, None, 100.0, stamp="2024-07-01T08:00:00")] * 2,
]


def expected_records(spark):
    records, rows, old = [], [], {}
    for month, batch in zip((D(2024, 4, 1), D(2024, 5, 1), D(2024, 7, 1)), MONTHS):
        rows = rows + batch
        new = {(row.symbol, row.trade_date): tuple(row[name] for name in COMPARED)
               for row in bars.features_from_raw(raw_frame(spark, rows)).collect()}
        changed = {key[1] for key in old.keys() | new.keys() if old.get(key) != new.get(key)}
        records.append((month, len(batch), len(changed), max(day for _, day in new)))
        old = new
    return records


def test_ledger_follows_history_through_a_restart_and_a_replay(spark, tmp_path):
    source, checkpoint, folder = (str(tmp_path / name) for name in ("landing", "checkpoint", "ledger"))
    for batch in MONTHS:
        raw_frame(spark, batch).coalesce(1).write.mode("append").parquet(source)
        ProgressLedger(spark, folder).start(source, checkpoint).awaitTermination()
    ledger = ProgressLedger(spark, folder)
    expected = expected_records(spark)
    assert sorted(map(tuple, ledger.records().collect())) == expected
    ledger.process_batch(raw_frame(spark, MONTHS[2]), 2)
    assert sorted(map(tuple, ledger.records().collect())) == expected


def test_no_rows_leave_no_record(spark, tmp_path):
    ledger = ProgressLedger(spark, str(tmp_path))
    ledger.process_batch(spark.createDataFrame([], schemas.RAW_BARS), 0)
    assert ledger.records().count() == 0


def test_files_that_land_together_are_one_batch(spark, tmp_path):
    source, checkpoint, folder = (str(tmp_path / name) for name in ("landing", "checkpoint", "ledger"))
    raw_frame(spark, MONTHS[0]).repartition(3).write.parquet(source)
    ledger = ProgressLedger(spark, folder)
    ledger.start(source, checkpoint).awaitTermination()
    assert [row.rows for row in ledger.records().collect()] == [len(MONTHS[0])]
