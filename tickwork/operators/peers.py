"""For each symbol, the others whose returns move most alike.

Every pair of symbols is compared, but no row is made for a pair and date. The return
series are packed into blocks of symbols, one row for each. A Cartesian join reads the
stored blocks and pairs them without a shuffle, and two blocks are compared by matrix
products. A task passes on only the best peers that it found for each symbol.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SYMBOLS = 256
TASK_BLOCKS = 8  # a task compares this many blocks with as many others
ROUNDING = 1e-9  # share of the mean square below which a variance may be rounding only
SAME_DIGITS = 10  # correlations equal in these digits are ordered by symbol

PEERS_DDL = "symbol string, peer string, days long, correlation double"
PEERS = pa.schema([("symbol", pa.string()), ("peer", pa.string()), ("days", pa.int64()), ("correlation", pa.float64())])


def return_table(series: pd.DataFrame) -> np.ndarray:
    """Returns by date and symbol, NaN where a symbol has none."""
    days = np.unique(np.concatenate(series["days"].to_list()))
    table = np.full((len(days), len(series)), np.nan)
    for column, (own, returns) in enumerate(zip(series["days"], series["returns"])):
        table[np.searchsorted(days, own), column] = returns
    return table


def correlations(table: np.ndarray, first: np.ndarray, second: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Common days and Pearson correlation of each column of ``first`` with each of ``second``.

    The correlation is NaN where two columns share fewer than ``min_days`` days or one
    of them is constant there.
    """
    known = ~np.isnan(table)
    values = np.where(known, table - np.nanmean(table, axis=0), 0.0)
    mask = known.astype(float)
    a, b, a_known, b_known = values[:, first], values[:, second], mask[:, first], mask[:, second]
    days = a_known.T @ b_known
    with np.errstate(invalid="ignore", divide="ignore"):
        a_sum, b_sum = a.T @ b_known, a_known.T @ b
        a_square, b_square = (a * a).T @ b_known, a_known.T @ (b * b)
        a_spread, b_spread = a_square - a_sum ** 2 / days, b_square - b_sum ** 2 / days
        result = (a.T @ b - a_sum * b_sum / days) / np.sqrt(a_spread * b_spread)
    result[days < min_days] = np.nan
    doubtful = (days >= min_days) & ((a_spread <= ROUNDING * a_square) | (b_spread <= ROUNDING * b_square))
    for i, j in np.argwhere(doubtful):
        pair = table[:, [first[i], second[j]]]
        pair = pair[~np.isnan(pair).any(axis=1)]
        constant = (pair.min(axis=0) == pair.max(axis=0)).any()
        result[i, j] = np.nan if constant else np.corrcoef(pair.T)[0, 1]
    return days.astype(np.int64), result


def _block(batch: pa.RecordBatch, row: int, side: str) -> pd.DataFrame:
    """The symbols, days and returns of one packed block."""
    symbols, days, returns = (batch.column(f"{name}_{side}")[row].values for name in ("symbols", "days", "returns"))
    cuts = np.cumsum(days.value_lengths().to_numpy())[:-1]
    return pd.DataFrame({"symbol": symbols.to_pylist(), "days": np.split(days.flatten().to_numpy(), cuts),
                         "returns": np.split(returns.flatten().to_numpy(), cuts)})


def _best_of_pair(one: pd.DataFrame, two: pd.DataFrame | None, peers: int, min_days: int) -> list[pd.DataFrame]:
    """The best peers that two blocks, or the symbols of one, offer each other."""
    part = one if two is None else pd.concat([one, two], ignore_index=True)
    symbols, first = part["symbol"].to_numpy(object), np.arange(len(one))
    second = first if two is None else np.arange(len(one), len(part))
    days, alike = correlations(return_table(part), first, second, min_days)
    if two is None:  # each pair once, then mirrored
        alike = np.triu(alike, 1) + np.triu(alike, 1).T
        np.fill_diagonal(alike, np.nan)
        sides = [(first, second, days, alike)]
    else:
        sides = [(first, second, days, alike), (second, first, days.T, alike.T)]
    found = []
    for rows, columns, shared, values in sides:
        best = np.argsort(-values.round(SAME_DIGITS), axis=1, kind="stable")[:, :peers]  # NaN comes last
        row = np.repeat(np.arange(len(rows)), best.shape[1])
        column = best.ravel()
        kept = ~np.isnan(values[row, column])
        row, column = row[kept], column[kept]
        found.append(pd.DataFrame({"symbol": symbols[rows[row]], "peer": symbols[columns[column]],
                                   "days": shared[row, column], "correlation": values[row, column]}))
    return found


def most_alike(returns: DataFrame, peers: int = 10, min_days: int = 60) -> DataFrame:
    """Up to ``peers`` peers of each symbol, best first, from ``returns`` (``symbol``, ``trade_date``, ``return``).

    Two symbols are compared over the dates on which both have a return, at least
    ``min_days``. A series is as long as the calendar, so a task holds blocks of bounded size.
    """
    series = returns.where("return is not null").groupBy("symbol").agg(F.array_sort(F.collect_list(
        F.struct(F.unix_date("trade_date").alias("day"), "return"))).alias("rows")).select(
            "symbol", F.col("rows.day").alias("days"), F.col("rows.return").alias("returns")).checkpoint()
    blocks = max(1, -(-series.count() // BLOCK_SYMBOLS))
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int").alias("block")
    packed = series.groupBy(block).agg(F.array_sort(F.collect_list(F.struct("symbol", "days", "returns"))).alias("rows")).select(
        "block", F.col("rows.symbol").alias("symbols"), F.col("rows.days").alias("days"), F.col("rows.returns").alias("returns"))
    packed = packed.repartition(-(-blocks // TASK_BLOCKS)).checkpoint()
    one, two = (packed.select(*(F.col(name).alias(f"{name}_{side}") for name in packed.columns)) for side in ("one", "two"))
    paired = one.join(two.hint("shuffle_replicate_nl"), F.col("block_one") <= F.col("block_two"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for row in range(batch.num_rows):
                same = batch.column("block_one")[row] == batch.column("block_two")[row]
                found += _best_of_pair(_block(batch, row, "one"), None if same else _block(batch, row, "two"), peers, min_days)
        if found:
            rows = pd.concat(found)
            rows["order"] = -rows["correlation"].round(SAME_DIGITS)
            rows = rows.sort_values(["symbol", "order", "peer"]).groupby("symbol").head(peers)
            yield pa.RecordBatch.from_pandas(rows[PEERS.names], PEERS, preserve_index=False)

    best = Window.partitionBy("symbol").orderBy(F.round("correlation", SAME_DIGITS).desc(), "peer")
    return paired.mapInArrow(compare, PEERS_DDL).withColumn(
        "position", F.row_number().over(best)).where(F.col("position") <= peers).select(
            "symbol", "position", "peer", "days", "correlation")
