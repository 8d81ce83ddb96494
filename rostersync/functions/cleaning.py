"""Column expressions that clean and recode raw member, employer and contact values.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of free text: ASCII white space
# (including vertical tab), every Unicode separator and the byte-order mark.
_WS = r"[\s\x{0B}\p{Z}\x{FEFF}]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_null(c: Column | str) -> Column:
    """Empty text as null (the source database stores '' and null alike)."""
    c = _c(c)
    return F.nullif(c, F.lit(""))


def digits(c: Column | str) -> Column:
    """Keep only the ASCII digits 0-9; null and digit-free values give ''."""
    return F.regexp_replace(F.coalesce(_c(c), F.lit("")), "[^0-9]", "")


def has_digit(c: Column | str) -> Column:
    """True when the value contains at least one ASCII digit (false for null)."""
    return F.coalesce(_c(c).rlike("[0-9]"), F.lit(False))


def strip_ws(c: Column | str) -> Column:
    """Trim leading and trailing white space of every kind (tabs, CR, LF, NBSP...)."""
    return F.regexp_replace(_c(c), _EDGE_WS, "")


def cut(c: Column | str, width: int) -> Column:
    """First ``width`` characters; null stays null."""
    return F.substring(_c(c), 1, width)


def cut_or_empty(c: Column | str, width: int) -> Column:
    """First ``width`` characters; null becomes ''."""
    return F.coalesce(cut(c, width), F.lit(""))


def house_number_numeric(c: Column | str) -> Column:
    """Integer value of a trimmed all-digit house number, else 0 (' 007 ' -> 7, '12A' -> 0)."""
    t = strip_ws(c)
    return (F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("decimal(38,0)"))
            .otherwise(F.lit(0).cast("decimal(38,0)")))


def house_number_text(c: Column | str) -> Column:
    """Trimmed house number as text; null or blank gives '0'. Inner spaces and case are kept."""
    return F.coalesce(F.nullif(strip_ws(c), F.lit("")), F.lit("0"))


def house_number_digits_text(c: Column | str) -> Column:
    """Decimal text of the integer value of an all-digit house number, else '0' ('007' -> '7').

    Leading zeros are stripped textually, so arbitrarily long digit runs stay exact.
    """
    t = strip_ws(c)
    return (F.when(t.rlike(r"^[0-9]+\z"), F.regexp_replace(t, r"^0+(?=[0-9])", ""))
            .otherwise(F.lit("0")))


def recode_role(member_type: Column | str = "member_type", kinship: Column | str = "kinship") -> Column:
    """Partner role code: holder 1; dependent child 4, spouse 3, 'H' 6, parent 8; else 10."""
    mt, k = _c(member_type), _c(kinship)
    dependent = (F.when(k == "F", 4).when(k.isin("E", "J"), 3).when(k == "H", 6)
                 .when(k.isin("P", "M"), 8).otherwise(10))
    return (F.when(mt == "T", 1).when(mt == "D", dependent).otherwise(10)).cast("int")


def recode_sex(sex: Column | str = "sex") -> Column:
    """Partner sex code: 1 for exactly 'M', else 0 (null included)."""
    return F.when(_c(sex) == "M", 1).otherwise(0).cast("int")


def recode_phone_type(phone_type: Column | str = "phone_type") -> Column:
    """Partner contact type of a phone: business 8, home or mobile 1, message 10, else null."""
    t = _c(phone_type)
    return (F.when(t == "E", 8).when(t.isin("R", "C"), 1).when(t == "W", 10)).cast("int")


def compose_phone(area_code: Column | str = "area_code", number: Column | str = "number") -> Column:
    """Area code followed by number, a null part read as empty; null when both are empty."""
    joined = F.concat(F.coalesce(_c(area_code), F.lit("")), F.coalesce(_c(number), F.lit("")))
    return F.nullif(joined, F.lit(""))


def sanitize_message(c: Column | str) -> Column:
    """Replace each run of CR, LF or ';' with one space, for delimited reports."""
    return F.regexp_replace(_c(c), r"[\r\n;]+", " ")


def is_2xx(http_status: Column | str = "http_status") -> Column:
    """True for a 2xx answer; false for any other status or no response."""
    s = _c(http_status)
    return F.coalesce(s.between(200, 299), F.lit(False))


def day_text(c: Column | str) -> Column:
    """yyyy-MM-dd of a timestamp."""
    return F.date_format(_c(c), "yyyy-MM-dd")


def month_text(c: Column | str) -> Column:
    """yyyyMM of a timestamp."""
    return F.date_format(_c(c), "yyyyMM")
