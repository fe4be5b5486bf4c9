"""Column expressions: all built-in Spark functions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_time(epoch_ms) -> Column:
    """Epoch milliseconds to a UTC timestamp truncated to the minute."""
    return F.date_trunc("minute", F.timestamp_millis(col(epoch_ms)))


def filled_purchase_id(txn) -> Column:
    """A missing purchase id reads as 0."""
    return F.coalesce(col(txn), F.lit(0).cast("bigint"))


def is_transaction(txn) -> Column:
    """1 when the event carries a purchase id other than 0 (NULL counts as 0)."""
    return (filled_purchase_id(txn) != 0).cast("int")


def is_event(event, name: str = "addtocart") -> Column:
    """1 when the event text is exactly `name` (case and spaces matter)."""
    return F.coalesce(col(event) == F.lit(name), F.lit(False)).cast("int")


def parse_integer(text, to: str = "bigint") -> Column:
    """Strict integer parse of text: '12' -> 12; '', '12.0', 'x' -> NULL."""
    c = col(text)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(to))


def weekday_monday0(ts) -> Column:
    """Day of week with Monday 0 .. Sunday 6."""
    return F.weekday(col(ts))


def whole_days_between(start, end) -> Column:
    """Whole 24-hour days elapsed from start to end (a started day does not count)."""
    return F.floor((F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(86_400_000_000)).cast("bigint")


def min_max_scaled(value, low, high) -> Column:
    """(value - low) / (high - low), 0 when the range is empty."""
    return F.coalesce(F.try_divide(col(value) - col(low), col(high) - col(low)).cast("double"),
                      F.lit(0.0))


def stand_in_score(item_id="item_id", user_id="user_id") -> Column:
    """Deterministic score in [0, 1) that replaces a model where one is not needed:
    ((item_id * 7919 + user_id * 104729) mod 10007) / 10007."""
    return ((col(item_id) * 7919 + col(user_id) * 104729) % 10007).cast("double") / F.lit(10007.0)


def safe_ratio(num, den) -> Column:
    """num / den as a double, 0 when den is 0."""
    return F.coalesce(F.try_divide(col(num).cast("double"), col(den).cast("double")), F.lit(0.0))
