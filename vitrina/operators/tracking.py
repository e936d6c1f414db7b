"""Following the unit types of a project from day to day.

Names of unit types collide and prices change, so no key identifies a unit type over time. Each day's unit
types are therefore paired with those of the day before so that all differences together are smallest.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators.metrics import day_rows

#: Each of these that differs costs 1; the price costs its relative change.
IDENTITY = ("modelo", "area_m2", "dormitorios", "banos", "piso_min", "piso_max")
TRACKED = (
    "url string, as_of_date date, card_pos int, modelo string, precio_desde double, "
    "prev_date date, prev_card_pos int, unit_id string, day_cost double"
)


def pair_cost(a: tuple, b: tuple) -> float:
    """Difference of two unit types, each (fields, currency, price or None)."""
    cost = float(sum(x != y for x, y in zip(a[0], b[0])))
    if a[1] != b[1] or a[2] is None or b[2] is None:
        return cost + 1
    return cost if a[2] == b[2] else cost + min(1.0, abs(a[2] - b[2]) / max(a[2], b[2]))


def _near(before: list[tuple], now: list[tuple]) -> dict[int, dict[int, float]]:
    """What each possible pair saves against leaving both unpaired, which costs 2.

    A pair that saves anything differs in one field at most, so it agrees in the first or the second half of them.
    """
    half = len(IDENTITY) // 2
    index = defaultdict(list)
    for j, b in enumerate(before):
        index[0, b[0][:half]].append(j)
        index[1, b[0][half:]].append(j)
    saved: dict[int, dict[int, float]] = {}
    for i, a in enumerate(now):
        near = {j: 2 - pair_cost(a, before[j]) for j in {*index[0, a[0][:half]], *index[1, a[0][half:]]}}
        saved[i] = {j: s for j, s in near.items() if s > 0}
    return saved


def best_pairs(before: list[tuple], now: list[tuple]) -> dict[int, int]:
    """The pairing {place in now: place in before} of least total cost, where each unpaired unit type costs 1.

    Unit types are added one by one; each time the chain of exchanges that saves most is made, which keeps the pairing the best one so far.
    """
    saved = _near(before, now)
    partner: dict[int, int] = {}  # of before
    pairs: dict[int, int] = {}
    for start in range(len(now)):
        # Longest chains from start by repeated relaxation; pairings that are best so far leave no cycle that gains.
        gain, came = {start: 0.0}, {}
        ends: dict[int, float] = {}
        queue = [start]
        while queue:
            i = queue.pop(0)
            for j, s in saved[i].items():
                if pairs.get(i) == j:
                    continue
                total = gain[i] + s
                if total <= ends.get(j, -math.inf) + 1e-12:
                    continue
                ends[j], came[j] = total, i
                if (k := partner.get(j)) is not None and total - saved[k][j] > gain.get(k, -math.inf) + 1e-12:
                    gain[k] = total - saved[k][j]
                    queue.append(k)
        free = [(total, -j) for j, total in ends.items() if j not in partner]
        # A chain may also end by leaving a unit type of today unpaired again.
        drop = max(((g, -i) for i, g in gain.items()), default=(0.0, -start))
        best = max(free, default=(-math.inf, 0))
        if best[0] > drop[0]:
            j = -best[1]
        elif drop[0] > 1e-12:
            j = pairs.pop(-drop[1])
        else:
            continue
        while True:
            i = came[j]
            other = pairs.get(i)
            pairs[i], partner[j] = j, i
            if i == start:
                break
            j = other
    return pairs


def _follow(rows: pd.DataFrame) -> pd.DataFrame:
    """One URL's unit types over all its days, each with its partner and the id they share."""
    out, before, ids, last = [], [], [], None
    url = rows["url"].iloc[0]
    for day, group in rows.sort_values(["as_of_date", "card_pos"]).groupby("as_of_date", sort=True):
        prices = [None if pd.isna(p) else p for p in group["price"]]
        now = list(zip(map(tuple, group["fields"]), group["moneda"], prices))
        positions = group["card_pos"].tolist()
        pairs = best_pairs([b[1] for b in before], now) if last else {}
        cost = sum(pair_cost(now[i], before[j][1]) for i, j in pairs.items()) + len(now) + len(before) - 2 * len(pairs)
        new = []
        for i, (pos, modelo, price) in enumerate(zip(positions, group["modelo"], group["precio_desde"])):
            j = pairs.get(i)
            unit = hashlib.sha1(f"{url}|{day}|{pos}".encode()).hexdigest() if j is None else ids[j]
            new.append(unit)
            out.append((url, day, pos, modelo, price, last, None if j is None else before[j][0], unit, cost if last else None))
        before, ids, last = list(zip(positions, now)), new, day
    found = pd.DataFrame(out, columns=[c.split()[0] for c in TRACKED.split(", ")])
    return found.astype({"prev_card_pos": "Int32", "day_cost": "Float64"})


def track_unit_types(typologies: DataFrame) -> DataFrame:
    """Each URL's unit types per captured day with their partner on its captured day before.

    ``unit_id`` stays the same along partners; ``day_cost`` is the cost of the day's whole pairing. Cards alike in all
    but place and raw text are one unit type. One task holds a URL's history: one page per calendar day,
    however often it was captured.
    """
    alike = [c for c in typologies.columns if c not in ("card_pos", "raw")]
    rows = day_rows(typologies).groupBy(*alike, "as_of_date").agg(F.min("card_pos").alias("card_pos"))
    # As text, so that nulls and NaN stay apart in pandas; adding 0 makes -0.0 the same as 0.0.
    fields = F.array(*[F.coalesce((F.col(c) if c == "modelo" else F.col(c) + F.lit(0)).cast("string"), F.lit("\0")) for c in IDENTITY])
    price = F.when((F.col("precio_desde") > 0) & ~F.isnan("precio_desde"), F.col("precio_desde"))
    rows = rows.select("url", "as_of_date", "card_pos", "modelo", "precio_desde", F.coalesce("moneda", F.lit("")).alias("moneda"), fields.alias("fields"), price.alias("price"))
    return rows.groupBy("url").applyInPandas(_follow, TRACKED)
