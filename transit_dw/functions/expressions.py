"""Column expressions used by the loads, all built from ``pyspark.sql.functions``.

They stay inside the JVM and whole-stage code generation; none needs Python on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transit_dw.tables import DEFAULT_CATEGORY, MONTHS_PT, WEEKDAYS_PT


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def timestamp_to_date(ts) -> Column:
    """The calendar date of a timestamp without time zone."""
    return F.to_date(_c(ts))


def weekday_name_pt(d) -> Column:
    """Portuguese weekday name; ``dayofweek`` counts Sunday as 1."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAYS_PT]), F.dayofweek(_c(d)))


def date_parts(d) -> dict[str, Column]:
    d = _c(d)
    return {"dia": F.dayofmonth(d), "mes": F.month(d), "trimestre": F.quarter(d), "ano": F.year(d)}


def time_of_day(ts) -> Column:
    """``HH:mm:ss.SSSSSS`` of a timestamp, microseconds kept.

    Built from the field values, so no time zone is involved and a daylight-saving gap in the
    session zone cannot shift the hour.
    """
    ts = _c(ts)
    seconds = F.extract(F.lit("SECOND"), ts).cast("decimal(8,6)").cast("string")
    return F.concat(F.lpad(F.hour(ts).cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(F.minute(ts).cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(seconds, 9, "0"))


def micros(ts) -> Column:
    """Microseconds from 1970 to a timestamp without time zone, from its field values alone."""
    ts = _c(ts)
    seconds = F.unix_date(F.to_date(ts)).cast("long") * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts).cast("decimal(8,6)") * 1_000_000).cast("long")


def round_money(x, precision: int = 20, scale: int = 2) -> Column:
    """A binary float to ``decimal(precision, scale)``.

    The float is first written with 15 significant digits, then rounded half away from zero,
    so 1.005 gives 1.01 and 1.0049999999999997 gives 1.01. Values that do not fit give null.
    """
    x = _c(x)
    text = F.format_string("%.15g", x)
    return F.when(x.isNotNull(), text.try_cast(f"decimal({precision},{scale})"))


def money_cents(x) -> Column:
    """Money rounded as ``round_money``, as integer cents."""
    return (round_money(x, 38, 2) * 100).cast("long")


def default_category(c) -> Column:
    c = _c(c)
    return F.when(c.isNull() | (c == ""), F.lit(DEFAULT_CATEGORY)).otherwise(c)


def iso_date(text) -> Column:
    """``yyyy-MM-dd`` text to a date; null when it is not a valid calendar date."""
    t = _c(text)
    shaped = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(t, "yyyy-MM-dd"))


def dmy_date(text) -> Column:
    """``dd/MM/yyyy`` text to a date; null when invalid."""
    t = _c(text)
    shaped = t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    return F.when(shaped, F.try_to_date(t, "d/M/yyyy"))


def date_text(d) -> Column:
    return F.date_format(_c(d), "yyyy-MM-dd")


_PT_DATE = r"(?iU)^(3[01]|[12][0-9]|0?[1-9])\s+(" + "|".join(MONTHS_PT) + r")\s+([0-9]{2})$"


def parse_pt_date(text) -> Column:
    """``d mmm yy`` with a Portuguese month abbreviation in any case, to a date.

    Two-digit years 69-99 are 19xx and 00-68 are 20xx. Text that does not have this shape, or
    names a day the month lacks (``31 fev 25``), gives null.
    """
    t = _c(text)
    matched = t.rlike(_PT_DATE)
    day = F.regexp_extract(t, _PT_DATE, 1).cast("int")
    month_name = F.lower(F.regexp_extract(t, _PT_DATE, 2))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS_PT]), month_name).cast("int")
    yy = F.regexp_extract(t, _PT_DATE, 3).cast("int")
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    iso = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(matched, F.try_to_date(iso, "yyyy-MM-dd"))


def unicode_strip(c) -> Column:
    """Strip leading and trailing Unicode white space (tabs, no-break spaces included)."""
    return F.regexp_replace(_c(c), r"(?U)^\s+|\s+$", "")


def split_city_state(place) -> tuple[Column, Column, Column]:
    """``City / UF`` to stripped city and state, plus whether it has exactly one '/'."""
    p = _c(place)
    parts = F.split(p, "/", -1)
    ok = F.size(parts) == 2
    return (F.when(ok, unicode_strip(F.get(parts, 0))), F.when(ok, unicode_strip(F.get(parts, 1))), ok)


def normalize_cpf(c) -> Column:
    """A tax id without dots and hyphens."""
    return F.translate(_c(c), ".-", "")


def normalize_plate(c) -> Column:
    """A plate without hyphens, upper-cased, cut to seven characters."""
    return F.substring(F.upper(F.translate(_c(c), "-", "")), 1, 7)


def add_minutes(ts, minutes) -> Column:
    return _c(ts) + F.make_dt_interval(mins=_c(minutes) if not isinstance(minutes, int) else F.lit(minutes))


def char_length(c) -> Column:
    """Length in Unicode code points, trailing spaces counted."""
    return F.char_length(_c(c))
