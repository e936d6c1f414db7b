"""Unit types are paired from day to day at the least total cost."""

import datetime as dt
import random
from itertools import permutations
from vitrina.operators.tracking import best_pairs, pair_cost
from vitrina.plans.base import table


def total(before, now, pairs) -> float:
    return sum(pair_cost(now[i], before[j]) for i, j in pairs.items()) + len(before) + len(now) - 2 * len(pairs)


def least(before, now) -> float:
    """The least cost over all pairings, by trying them all."""
    places = [*range(len(before)), *[None] * len(now)]
    return min(total(before, now, {i: j for i, j in enumerate(p) if j is not None}) for p in set(permutations(places, len(now))))


def test_pairing_equals_exhaustive_search():
    random.seed(5)
    for _ in range(400):
        def day():
            return [(tuple(random.choice("ab") for _ in range(6)) if random.random() < 0.3 else ("a",) * 5 + (random.choice("abc"),), random.choice(["S/", "S/", "US$"]), random.choice([None, 100.0, 110.0, 150.0, 400.0])) for _ in range(random.randint(0, 4))]
        before, now = day(), day()
        pairs = best_pairs(before, now)
        assert len(set(pairs.values())) == len(pairs)
        assert abs(total(before, now, pairs) - least(before, now)) < 1e-9
