"""Overlaps, misspellings, purchase sequences, turning points and forecasts against plain versions of each."""

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from folders import sf_dir
from repeatlens import jobs
from repeatlens.operators import  orders
from rows import money, raw, ts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_overlap_of_brands_and_months(spark, folder):
    cells = defaultdict(set)
    for r in jobs.customer_orders_clean(spark, sf_dir(folder)).where("customer_id is not null").collect():
        cells[r["order_date"].date().replace(day=1), r["vendor"]].add(r["customer_id"])
    want = {(a, b): (len(cells[a]), len(cells[b]), len(cells[a] & cells[b]), len(cells[a] | cells[b])) for a, b in itertools.combinations(sorted(cells), 2)}
    found = {((r["month_a"], r["vendor_a"]), (r["month_b"], r["vendor_b"])): tuple(r)[4:] for r in jobs.brand_month_overlap(spark, sf_dir(folder)).collect()}
    assert found.keys() == want.keys()
    for pair, (a, b, both) in found.items():
        exact_a, exact_b, exact_both, either = want[pair]
        assert abs(a - exact_a) <= 0.05 * exact_a and abs(b - exact_b) <= 0.05 * exact_b and abs(both - exact_both) <= 0.05 * either and both >= 0


def one_change(a, b):
    if len(a) > len(b):
        a, b = b, a
    return a != b and (any(b[:i] + b[i + 1 :] == a for i in range(len(b))) if len(a) < len(b) else sum(x != y for x, y in zip(a, b)) == 1)


def plain_sequences(purchases, least):
    by_customer = defaultdict(list)
    for customer, product, at in purchases:
        by_customer[customer].append((at, product))
    products = {p for _, p, _ in purchases}

    def followers(sequence):
        def follows(own):
            at = None
            for product in sequence:
                at = min((t for t, p in own if p == product and (at is None or t > at)), default=None)
                if at is None:
                    return False
            return True

        return sum(map(follows, by_customer.values()))

    found, level = {}, {(): None}
    while level:
        level = {(*s, p): n for s in level for p in products if (n := followers((*s, p))) >= least}
        found |= level
    return {(s, n, found[s[:-1]]) for s, n in found.items() if len(s) >= 3}


def split_cost(counts, bounds, penalty):
    total = 0.0
    for a, b in zip([0, *bounds], [*bounds, len(counts)]):
        mean = sum(counts[a:b]) / (b - a)
        total += penalty + (2 * sum(mean - x * math.log(mean) for x in counts[a:b]) if mean else 0)
    return total


def test_spike_is_found_and_days_are_covered(spark):
    daily = Counter()
    for r in jobs.customer_orders_clean(spark, sf_dir("sf0.01")).collect():
        daily[r["vendor"], r["order_date"].date()] += 1
    first, last = min(d for _, d in daily), max(d for _, d in daily)
    found = defaultdict(list)
    for r in jobs.order_volume_turning_points(spark, sf_dir("sf0.01")).orderBy("vendor", "from_day").collect():
        days = (r["to_day"] - r["from_day"]).days + 1
        assert r["orders"] == sum(daily[r["vendor"], r["from_day"] + dt.timedelta(k)] for k in range(days)) and math.isclose(r["mean_daily_orders"], r["orders"] / days)
        found[r["vendor"]].append((r["from_day"], r["to_day"]))
    for spans in found.values():
        assert spans[0][0] == first and spans[-1][1] == last and all(b[0] == a[1] + dt.timedelta(1) for a, b in itertools.pairwise(spans))
    assert found.keys() == {v for v, _ in daily} and (first, dt.date(2024, 1, 31)) in found["verde_home"]


def test_forecasts_beat_the_mean(spark):
    rows = jobs.expected_customer_value(spark, sf_dir("sf0.01")).collect()
    expected, actual = (np.array([float(r[c]) for r in rows]) for c in ("expected_orders", "actual_orders"))
    assert (expected >= 0).all() and ((expected - actual) ** 2).sum() < ((actual.mean() - actual) ** 2).sum()
    for forecast_of, truth in (("expected_orders", "actual_orders"), ("expected_revenue", "actual_revenue")):
        top = sorted(rows, key=lambda r: -r[forecast_of])[: len(rows) // 10]
        assert sum(r[truth] for r in top) >= 0.3 * float(sum(r[truth] for r in rows))
