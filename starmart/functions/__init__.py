"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they run inside whole-stage code generation."""

from starmart.functions.money import (cents, cents_to_money, div_round_half_away,
                                      mean_cents, percent_change)
from starmart.functions.cleaning import (is_qualifying, parse_date, parse_timestamp_ntz,
                                         price_is_valid, normalize_email, trim_spaces,
                                         utc_date, phone_digits)

__all__ = ["cents", "cents_to_money", "div_round_half_away", "mean_cents", "percent_change",
           "is_qualifying", "parse_date", "parse_timestamp_ntz", "price_is_valid",
           "normalize_email", "trim_spaces", "utc_date", "phone_digits"]
