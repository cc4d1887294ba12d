"""A ledger of the landing stream: what each micro-batch logged and changed.

The rows of one write month land together, so each micro-batch is one month. Its record
holds the number of rows, on how many trade dates history changed, and how far history
reaches. Only the trade dates that the batch can change are computed.

A record also carries a fingerprint of history on every trade date: the number of its rows
and a 64-bit hash of them. The next batch compares with it instead of computing history as
it stood before. Record and state are committed by one write, and a batch that is replayed
after a crash replaces its own record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwork import schemas
from tickwork.operators import bars
from tickwork.plans.marts import BAR_KEY
from tickwork.session import apply_defaults
from tickwork.sources import storage
from tickwork.streaming.landing_stream import LOG_SCHEMA

RECORD_DDL = "batch_month date, rows long, dates_changed long, history_through date, fingerprints map<date, struct<bars long, hash long>>"
COMPARED = [name for name in schemas.FEATURE_COLUMNS if name not in (*BAR_KEY, "ingested_at")]


def write_month() -> Column:
    """First day of the UTC month in which a raw row was written."""
    return F.to_date(F.concat(F.substring("ingested_at", 1, 7), F.lit("-01")))


class ProgressLedger:
    """Progress records of a stream of landed raw rows, kept under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.log_path = f"{folder}/log"
        self.records_path = f"{folder}/records"

    def records(self) -> DataFrame:
        """One row per micro-batch whose record was committed."""
        paths = [f"{self.records_path}/version={version}" for version in storage.complete_versions(self.spark, self.records_path)]
        records = self.spark.read.schema(RECORD_DDL).parquet(*paths) if paths else self.spark.createDataFrame([], RECORD_DDL)
        return records.drop("fingerprints")

    def _fingerprints(self, batch_id: int) -> dict:
        """Fingerprint of history on each trade date before a batch; bounded by the calendar."""
        earlier = [version for version in storage.complete_versions(self.spark, self.records_path) if version < batch_id]
        if not earlier:
            return {}
        found = self.spark.read.schema(RECORD_DDL).parquet(f"{self.records_path}/version={earlier[-1]}").first().fingerprints
        return {day: tuple(mark) for day, mark in found.items()}

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Log the batch and commit its record; an empty batch leaves none."""
        apply_defaults(self.spark)
        path = f"{self.log_path}/batch_id={batch_id}"
        batch.select(*schemas.RAW_COLUMNS).write.mode("overwrite").parquet(path)
        month, rows, landings = self.spark.read.schema(schemas.RAW_BARS).parquet(path).agg(
            F.min(write_month()), F.count("*"), F.collect_set("landing_date")).first()
        if not rows:
            return
        log = storage.read_store(self.spark, self.log_path, LOG_SCHEMA).where(F.col("batch_id") <= batch_id)

        # A newer write of a file retires the older one, so all bars of these landings may change.
        dates = bars.dates_decided_in(log, landings)
        before = self._fingerprints(batch_id)
        after = {day: mark for day, mark in before.items() if day not in dates}
        if dates:
            values = ["symbol", *COMPARED, *(F.col(name).isNull() for name in COMPARED)]  # the hash skips NULLs
            after |= {row[0]: tuple(row[1:]) for row in bars.features_on_dates(log, dates).groupBy("trade_date").agg(
                F.count("*"), F.bit_xor(F.xxhash64(*values))).collect()}
        changed = sum(before.get(day) != after.get(day) for day in dates)
        self.spark.createDataFrame([(month, rows, changed, max(after, default=None), after)], RECORD_DDL).coalesce(1).write.mode(
            "overwrite").parquet(f"{self.records_path}/version={batch_id}")

    def start(self, source: str, checkpoint: str) -> StreamingQuery:
        """Take everything that has landed in ``source`` since the last start as one micro-batch."""
        stream = self.spark.readStream.schema(schemas.RAW_BARS).parquet(source)
        return stream.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", checkpoint).trigger(availableNow=True).start()
