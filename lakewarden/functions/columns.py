"""Column expressions shared by the cleaning, quality and observability jobs.

Every function here returns a Spark ``Column`` built from built-in functions,
so it runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as Java regular expressions know it: space, tab, line feed,
# vertical tab, form feed and carriage return.
ASCII_SPACE = r"[ \t\n\x0B\f\r]"

# Text that reads as a whole number: optional sign, digits, optional point and
# digits (the fraction is cut off), surrounded by optional ASCII white space.
WHOLE_NUMBER_PATTERN = rf"^{ASCII_SPACE}*([+-]?[0-9]+)(?:\.[0-9]+)?{ASCII_SPACE}*\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_whole_number(c: Column | str, type_name: str = "bigint") -> Column:
    """Read text as an integer of ``type_name``.

    Leading and trailing ASCII white space is ignored and a fraction is cut
    off. Any other text, or a value outside the type's range, gives NULL.
    """
    c = col_of(c)
    digits = F.when(c.rlike(WHOLE_NUMBER_PATTERN), F.regexp_extract(c, WHOLE_NUMBER_PATTERN, 1))
    return digits.try_cast(type_name)


def to_money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Convert to ``decimal(precision, scale)``, rounding half up.

    NaN, infinities and values that do not fit give NULL instead of failing.
    """
    return col_of(c).try_cast(f"decimal({precision},{scale})")


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(col_of(c))


def fingerprint(*cols: Column | str, sep: str = "|", null_safe: bool = False) -> Column:
    """Lower-case hex MD5 of the UTF-8 text of ``cols``.

    By default the values are joined by ``sep`` with NULLs skipped together
    with their separator, so (a, NULL, b) and (a, b, NULL) collide. With
    ``null_safe`` the hash covers a JSON rendering that keeps positions.
    """
    if null_safe:
        return F.md5(F.to_json(F.array(*[col_of(c).cast("string") for c in cols])))
    return F.md5(F.concat_ws(sep, *[col_of(c) for c in cols]))


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_midnight(day: Column | str) -> Column:
    """Midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(col_of(day)).cast("bigint") * F.lit(MICROS_PER_DAY))


def timestamp_literal(value: datetime | str) -> Column:
    """A timestamp literal fixed to an instant, independent of the session time zone.

    Naive datetimes and strings without an offset are read as UTC.
    """
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, exact to the microsecond."""
    return (F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))) / F.lit(1_000_000.0)


def escape_label_value(c: Column) -> Column:
    """Escape backslashes and double quotes with a backslash."""
    return F.regexp_replace(c, r'(["\\])', r"\\$1")


def series_key(name: Column | str, labels: Column | str) -> Column:
    """Identity of a metric series: its name plus its label set in any key order.

    The key is the name, followed, when there are labels, by ``{`` the pairs
    ``key="value"`` sorted by key and joined by ``,`` and ``}``. NULL labels
    equal empty labels.
    """
    name, labels = col_of(name), col_of(labels)
    pairs = F.transform(
        F.array_sort(F.map_entries(labels)),
        lambda e: F.concat(e["key"], F.lit('="'), F.coalesce(escape_label_value(e["value"]), F.lit("")), F.lit('"')),
    )
    return F.when(
        F.coalesce(F.size(labels), F.lit(0)) > 0,
        F.concat(name, F.lit("{"), F.array_join(pairs, ","), F.lit("}")),
    ).otherwise(name)
