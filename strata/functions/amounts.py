"""Repairs of sales line amounts and unit prices.

Both repairs read the original values, so they can be applied in one
projection; applying one and then feeding its result to the other would give
different answers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import ColumnOrName, _c


def truncating_div(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Integer quotient rounded toward zero; null when ``b`` is 0 or either is null."""
    a, b = _c(a), _c(b)
    return F.when(b != 0, (a / b).cast("int"))


def repaired_amount(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """quantity x |price| when the amount is missing, not positive, or differs
    from it; otherwise the amount (a null price keeps a positive amount)."""
    amount, qty, price = _c(amount), _c(qty), _c(price)
    expected = qty * F.abs(price)
    bad = amount.isNull() | (amount <= 0) | (expected.isNotNull() & (amount != expected))
    return F.when(bad, expected).otherwise(amount)


def derived_unit_price(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """The price, or, when it is missing or not positive, the original amount
    divided by quantity, truncated (null for quantity 0)."""
    amount, qty, price = _c(amount), _c(qty), _c(price)
    return F.when(price.isNull() | (price <= 0), truncating_div(amount, qty)).otherwise(price)
