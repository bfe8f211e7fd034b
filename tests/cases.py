"""Each job with the reference SQL that states its result."""
from repeatlens.operators import  clean, orders

# Results whose row order is part of the result.
ORDERED = {"brand_window_listing", "null_counts", "distinct_baskets", "top_products"}
