"""Column expressions for prices, fees and currency conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A round-trip price outside this range is more likely a parsing error than a real fare.
LOWEST_PLAUSIBLE_PRICE = 20
HIGHEST_PLAUSIBLE_PRICE = 20000


def is_plausible(price: Column) -> Column:
    """Check whether a price is within the plausible range for a round-trip fare."""
    return price.between(LOWEST_PLAUSIBLE_PRICE, HIGHEST_PLAUSIBLE_PRICE)


def all_in_price() -> Column:
    """Return the fare plus fees for one checked bag and one carry-on. Null fees default to zero."""
    default_fee = F.lit(0.0)
    return (
        F.col("price")
        + F.coalesce("checked_bag_fee", default_fee)
        + F.coalesce("carry_on_fee", default_fee)
    )


def convert_currency(amount: Column, rate: Column) -> Column:
    """Multiply an amount by an exchange rate and round half up to cents.

    Uses decimal arithmetic because binary floats can misround exact half cents. Amounts that overflow
    the decimal type fall back to an unrounded product, as they no longer have cent precision.
    """
    decimal_amount = F.round(
        amount.try_cast("decimal(22,8)") * rate.try_cast("decimal(15,10)"), 2
    )
    return F.coalesce(decimal_amount.cast("double"), amount * rate)
