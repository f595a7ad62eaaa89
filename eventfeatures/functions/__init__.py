"""Column-level helpers: lenient dates, exact money and offer keys."""

from eventfeatures.functions.dates import lenient_date, run_cutoff, run_date, utc_date
from eventfeatures.functions.money import (amount_expr, amount_exprs, factor_expr, product_expr, round_product,
                                           round_product_expr)
from eventfeatures.functions.offers import canonical_offer

__all__ = [
    "canonical_offer", "amount_expr", "amount_exprs", "factor_expr", "lenient_date", "product_expr", "round_product",
    "round_product_expr", "run_cutoff", "run_date", "utc_date",
]
