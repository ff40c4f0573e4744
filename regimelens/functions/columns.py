"""Scalar column expressions, all JVM-side so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five sentiment classes, in their natural order from fear to greed.
SENTIMENT_CLASSES = ["Extreme Fear", "Fear", "Neutral", "Greed", "Extreme Greed"]
# The two regimes that the Fear-versus-Greed reports compare.
BINARY_REGIMES = ["Fear", "Greed"]

# Directions that open or add long exposure, short exposure, or close a position.
LONG_DIRECTIONS = ["Open Long", "Buy", "Short > Long"]
SHORT_DIRECTIONS = ["Open Short", "Sell", "Long > Short"]
CLOSE_DIRECTIONS = ["Close Long", "Close Short"]

# Day-first India wall-clock time, every field with or without a leading zero.
IST_TIME_PATTERN = r"^\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}\z"

# Weekday names in calendar order, Monday first, as output column names.
WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ist_time(c) -> Column:
    """``D-M-YYYY H:MM`` text to TIMESTAMP_NTZ; NULL when malformed or not a real time.

    No time-zone shift: the wall-clock value is kept as is. A text is matched and cut
    into its fields once, as this is most of the work of reading fills.
    """
    c = col(c)
    fields = F.when(c.rlike(IST_TIME_PATTERN), F.split(F.translate(c, " :", "--"), "-"))

    def to_time(f: Column) -> Column:
        day, month, year, hour, minute = [F.get(f, i).cast("int") for i in range(5)]
        return F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))

    return F.get(F.transform(F.array(fields), to_time), 0)


def nan_to_null(c) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def flag_in(c, values: list[str]) -> Column:
    """1 when the text equals one of ``values`` exactly, else 0 (NULL gives 0)."""
    return F.when(col(c).isin(values), 1).otherwise(0).cast("int")


def win_flag(pnl) -> Column:
    """1 when PnL is strictly above 0 (before fees), else 0; NULL gives 0."""
    return F.when(col(pnl) > 0, 1).otherwise(0).cast("int")


def strip_whitespace(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines); NULL stays NULL."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def regime_of(label) -> Column:
    """Fold the five classes into Fear, Neutral and Greed; anything else is NULL."""
    label = col(label)
    return (F.when(label.isin("Extreme Fear", "Fear"), "Fear")
            .when(label.isin("Greed", "Extreme Greed"), "Greed")
            .when(label == "Neutral", "Neutral"))


def class_rank(label) -> Column:
    """1..5 for the five classes in order, NULL for other labels."""
    label = col(label)
    expr = None
    for i, name in enumerate(SENTIMENT_CLASSES, start=1):
        expr = F.when(label == name, i) if expr is None else expr.when(label == name, i)
    return expr.cast("int")


def round_half_even(c, digits: int) -> Column:
    """Round like ``x.round(d)`` in pandas: scale, round half to even, unscale; -0.0 becomes 0.0."""
    scale = 10.0 ** digits
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def clip(c, lo: float, hi: float) -> Column:
    """Clamp into [lo, hi], keeping NULL as NULL."""
    c = col(c)
    return F.when(c < lo, F.lit(float(lo))).when(c > hi, F.lit(float(hi))).otherwise(c)


def weekday_index(date) -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(col(date))


def account_label(account, archetype, width: int = 10) -> Column:
    """Short display label: the first ``width`` characters, an ellipsis, then the archetype."""
    return F.concat(F.substring(col(account), 1, width), F.lit("…  |  "), col(archetype))
