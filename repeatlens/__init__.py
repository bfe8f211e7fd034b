"""repeatlens: customer retention and lifetime-value analytics for a multi-brand
web shop, written as lazy Spark DataFrame plans.

The library turns raw line-item order exports into cleaned, pseudonymised line
items, folds them into one row per order and one row per customer, and derives
the retention, cohort, repurchase-timing, discount, cross-brand, lifetime-value,
product and dashboard tables on top of them.
"""

__all__ = ["schema", "sources", "functions", "operators", "plans", "streaming", "jobs"]
