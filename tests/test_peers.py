"""Correlation peers against a plain loop over all pairs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tickwork.operators import peers

START = dt.date(2024, 1, 1)


def made_up_returns() -> dict[str, dict[dt.date, float | None]]:
    """Fourteen symbols with gaps; one is constant, one short, and two are copies of each other."""
    rng = np.random.default_rng(5)
    market = rng.normal(0, 0.01, 90)
    returns = {}
    for number in range(14):
        own = market * (number % 5 - 1) + rng.normal(0, 0.01, 90)
        returns[f"S{number:02d}"] = {START + dt.timedelta(days=day): float(own[day]) for day in range(90) if rng.random() > 0.2}
    returns["FLAT"] = {START + dt.timedelta(days=day): 0.013 for day in range(90)}
    returns["SHORT"] = {START + dt.timedelta(days=day): float(market[day]) for day in range(10)}
    returns["COPY"] = dict(returns["S03"])
    returns["COPY"][START + dt.timedelta(days=200)] = None
    return returns


def plain_peers(returns, count, min_days):
    rows = set()
    for symbol, own in returns.items():
        found = []
        for peer, other in returns.items():
            days = [day for day in own if own[day] is not None and other.get(day) is not None]
            a, b = [own[day] for day in days], [other[day] for day in days]
            if peer != symbol and len(days) >= min_days and min(a) < max(a) and min(b) < max(b):
                found.append((-round(float(np.corrcoef(a, b)[0, 1]), 9), peer, len(days)))
        rows |= {(symbol, place, peer, days, -value) for place, (value, peer, days) in enumerate(sorted(found)[:count], 1)}
    return rows


@pytest.mark.parametrize("block", [256, 4])
def test_peers_equal_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(peers, "BLOCK_SYMBOLS", block)
    returns = made_up_returns()
    table = spark.createDataFrame([(symbol, day, value) for symbol, own in returns.items() for day, value in own.items()],
                                  "symbol string, trade_date date, return double")
    rows = peers.most_alike(table, 5, 30).collect()
    assert {(row.symbol, row.position, row.peer, row.days, round(row.correlation, 9)) for row in rows} == plain_peers(returns, 5, 30)
    assert peers.most_alike(table.limit(0)).count() == 0


def test_series_are_not_shuffled_for_each_pair_of_blocks(spark, monkeypatch, capsys):
    monkeypatch.setattr(peers, "BLOCK_SYMBOLS", 4)
    table = spark.createDataFrame([(symbol, day, value) for symbol, own in made_up_returns().items() for day, value in own.items()],
                                  "symbol string, trade_date date, return double")
    peers.most_alike(table, 5, 30).explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" in plan
    assert "Exchange" not in plan[plan.index("CartesianProduct"):]
