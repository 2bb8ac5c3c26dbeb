"""Preparation of listings for the insight jobs.

Rial amounts are converted with a fixed rate, the discount percentage is
derived, and only listings with a valid discount (0 to 100) are kept. These
"prepared rows" feed every grouped and binned insight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Conversion rate from Iranian rials to Egyptian pounds used for every amount.
RIAL_RATE = 0.00038
# The four money columns that are converted: two prices and two free-shipping thresholds.
MONEY_COLUMNS = ("price", "primaryPrice", "vendor_freeShippingToIran", "vendor_freeShippingToSameCity")


def convert_currency(df: DataFrame, cols: Sequence[str] = MONEY_COLUMNS, rate: float = RIAL_RATE) -> DataFrame:
    """Scale the money columns in place; NULL stays NULL."""
    return df.withColumns({c: F.col(c) * F.lit(rate) for c in cols})


def discount_pct(list_price: str = "primaryPrice", price: str = "price") -> Column:
    """0 when the list price is 0, else (list - price) / list * 100.

    NULL when either price is NULL.
    """
    lp, p = F.col(list_price), F.col(price)
    return (
        F.when(lp.isNull() | p.isNull(), F.lit(None).cast("double"))
        .when(lp == 0, F.lit(0.0))
        .otherwise((lp - p) / lp * F.lit(100.0))
    )


def prepare_listings(listings: DataFrame, rate: float = RIAL_RATE) -> DataFrame:
    """Converted listings with a ``discount`` column, valid discounts only.

    A pure projection and filter: Catalyst prunes the columns a later
    aggregate does not use, so a two-column insight still reads two columns.
    """
    converted = convert_currency(listings, MONEY_COLUMNS, rate)
    return converted.withColumn("discount", discount_pct()).where(F.col("discount").between(0.0, 100.0))
