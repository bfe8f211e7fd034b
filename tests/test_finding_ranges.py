"""Headline findings and their ranges against plain resampling of customers."""

from collections import defaultdict

import numpy as np
import pytest

from folders import sf_dir
from repeatlens import jobs


def per_customer(coc):
    """SUMS and first brand of each customer, from their orders in turn."""
    orders = defaultdict(list)
    for r in coc.where("customer_id is not null").collect():
        orders[r["customer_id"]].append(r)
    out = []
    for own in orders.values():
        own.sort(key=lambda r: (r["order_date"], r["order_name"] is None, r["order_name"]))
        revenue, later, won = float(sum(r["order_revenue"] or 0 for r in own)), own[1:], own[0]["discount_amount"] > 0
        again = len(own) > 1
        side = [len(later), sum(r["discount_amount"] > 0 for r in later), float(sum(r["discount_amount"] for r in later))]
        out.append((own[0]["vendor"], [1, again, revenue * (not again), revenue * again, won, won and again, *(x * won for x in side), *(x * (not won) for x in side)]))
    return out


def test_values_agree_with_the_analyses(spark):
    folder = sf_dir("sf0.001")
    found = {(r["finding"], r["brand"]): r["value"] for r in jobs.headline_finding_ranges(spark, folder).collect()}
    want = {("repeat_rate_pct", r["first_purchase_vendor"]): r["retention_rate"] for r in jobs.retention_by_first_vendor(spark, folder).collect()}
    want |= {("ltv_multiplier", r["first_purchase_vendor"]): r["ltv_multiplier"] for r in jobs.ltv_by_first_vendor(spark, folder).collect() if r["ltv_multiplier"] is not None}
    pct = lambda rows, column: {r["acquisition_type"].split()[0]: r[column] for r in rows.collect()}
    kinds, promo = pct(jobs.discount_retention(spark, folder), "second_order_retention_pct"), pct(jobs.promo_dependency(spark, folder), "promo_dependent_pct")
    want |= {("discount_repeat_gap", None): kinds["Discount"] - kinds["Full"], ("promo_gap", None): promo["Discount"] - promo["Full"]}
    found.pop(("repeat_rate_pct", None))
    found.pop(("excess_margin_cost", None))
    assert found.keys() == want.keys() and all(abs(found[k] - float(want[k])) < 0.0101 for k in want)
