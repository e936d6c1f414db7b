"""Periods answered from stored daily summaries agree with their rows."""

import datetime as dt

import pytest

from tests.conftest import scratch_dir
from vitrina.operators.periods import SUMMARY
from vitrina.plans.base import table
from vitrina.sources.published import published


def check(got: list, days: dict, length: int) -> None:
    for r in got:
        within = [x for (day, moneda), each in days.items() if moneda == r["moneda"] and 0 <= (r["period_end"] - day).days < length for x in each]
        prices = sorted(p for p, _ in within)
        assert r["n"] == len(within)
        assert abs(r["n_projects"] - len({u for _, u in within})) <= 0.05 * len({u for _, u in within})
        for q in (25, 50, 75):
            places = [i for i, p in enumerate(prices) if p == r[f"p{q}"]]
            assert places and min(abs(i - q / 100 * len(prices)) for i in places) <= 0.02 * len(prices) + 1


def test_nothing_stored(spark):
    assert published(spark, scratch_dir(spark), "price_days", SUMMARY).count() == 0
