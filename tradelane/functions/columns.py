"""Column expressions that clean and derive market fields.

Every function returns a ``Column`` built from Spark's own functions, so it runs
inside whole-stage code generation on the executors.  None of them reads the
clock, the session time zone or a Python value per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text timestamps as the market API writes them: UTC, second precision, 'Z' suffix.
ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
# Calendar days of the daily price history.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A whole number written in plain decimal digits.
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+\z"

# Location ids from 10^12 up are player structures, below are stations.
STRUCTURE_ID_FLOOR = 1_000_000_000_000

# Item attributes that carry the levels kept in the item tables.
META_LEVEL_ATTRIBUTE = 633
TECH_LEVEL_ATTRIBUTE = 422
META_GROUP_ATTRIBUTE = 1692


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_timestamp(c: Column | str) -> Column:
    """Parse 'YYYY-MM-DDTHH:MM:SSZ' text into a zone-less UTC timestamp.

    Anything else ('' , null, a malformed or impossible date) becomes null.  The
    shape check keeps lenient cast forms (a bare date, one-digit months) out;
    ``try_cast`` then rejects impossible calendar values.  The result does not
    depend on the session time zone.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_UTC_PATTERN), c.try_cast("timestamp_ntz"))


def iso_date(c: Column | str) -> Column:
    """Parse 'YYYY-MM-DD' text into a date; anything else becomes null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def offset_text(c: Column | str) -> Column:
    """Render a timestamp as text with microseconds and a UTC offset."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")


def offset_timestamp(c: Column | str) -> Column:
    """Parse text written by :func:`offset_text` (or any ISO form) back to a timestamp."""
    return F.try_to_timestamp(_col(c))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def elapsed_parts(start: Column | str, end: Column | str) -> Column:
    """Age split into hours (unbounded), minutes and seconds, as a struct."""
    secs = elapsed_seconds(start, end)
    return F.struct(
        F.floor(secs / 3600).cast("long").alias("hours"),
        F.floor((secs % 3600) / 60).cast("int").alias("minutes"),
        (secs % 60).cast("int").alias("seconds"),
    )


def attribute_level(attributes: Column | str, attribute_id: int) -> Column:
    """Integer value of one attribute in an array of ``{attribute_id, value}`` structs.

    The last entry with that id wins; its value is truncated toward zero.  A
    missing id, a null value or a null or empty array give null.
    """
    matches = F.filter(_col(attributes), lambda a: a["attribute_id"] == F.lit(attribute_id))
    last = F.try_element_at(matches, F.lit(-1))
    return last["value"].try_cast("int")


def nan_to_null(c: Column | str) -> Column:
    """Turn NaN into null so that sorting and comparison behave like SQL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def empty_to_null(c: Column | str) -> Column:
    """Turn an empty string into null."""
    return F.nullif(_col(c), F.lit(""))


def numeric_flag(c: Column | str) -> Column:
    """A number is true only when above 0; 0, negatives, NaN and null are false."""
    return F.coalesce(nan_to_null(c) > 0, F.lit(False))


def boolean_flag(c: Column | str) -> Column:
    """A boolean passes through; null becomes false."""
    return F.coalesce(_col(c), F.lit(False))


def positive_id(c: Column | str) -> Column:
    """A positive number as a whole id; 0, negatives, NaN and null become null."""
    c = nan_to_null(c)
    return F.when(c > 0, c.try_cast("long"))


def whole_number(c: Column | str) -> Column:
    """Text of decimal digits as a long; anything else (or an overflow) is null."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), c.try_cast("long"))


def owner_from_subject(c: Column | str) -> Column:
    """Owner id from a 'KIND:NET:<owner id>' subject: the third ':'-separated part."""
    return whole_number(F.split_part(_col(c), F.lit(":"), F.lit(3)))


def location_kind(location_id: Column | str) -> Column:
    """'station' below 10^12, 'structure' from there up."""
    c = _col(location_id)
    return F.when(c < STRUCTURE_ID_FLOOR, F.lit("station")).when(c.isNotNull(), F.lit("structure"))


def resolve_system(system_id: Column | str, solar_system_id: Column | str) -> Column:
    """Stations carry ``system_id`` and structures ``solar_system_id``; take whichever is set."""
    return F.coalesce(_col(system_id), _col(solar_system_id))


def url_region(url: Column | str) -> Column:
    """The number right after '/markets/' in a market URL's path, or null."""
    path = F.try_parse_url(_col(url), F.lit("PATH"))
    return whole_number(F.regexp_extract(path, r"/markets/([^/]*)", 1))


def url_query_number(url: Column | str, key: str) -> Column:
    """A whole-number query parameter of a URL, or null."""
    return whole_number(F.try_parse_url(_col(url), F.lit("QUERY"), F.lit(key)))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator``; a zero or null denominator gives null, never infinity."""
    return F.try_divide(_col(numerator), _col(denominator))


def freight_profit(profit: Column | str, packaged_volume: Column | str, rate: float) -> Column:
    """Profit after paying ``rate`` per unit of packaged volume."""
    return _col(profit) - _col(packaged_volume) * F.lit(float(rate))
