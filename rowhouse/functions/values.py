"""Typed values from worded listing text: prices, areas, room counts and dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowhouse.functions.text import WS_CLASS, digits_only, strip_ws

# Price units, matched as whole case-sensitive tokens: tỷ = 10^9, triệu = 10^6,
# nghìn = 10^3 đồng.
PRICE_UNITS = {"tỷ": 1_000_000_000, "triệu": 1_000_000, "nghìn": 1_000}

_UNIT_ALT = "|".join(PRICE_UNITS)

# After whitespace is normalised to single spaces, a term is an integer token that is
# either followed by a unit token or is the last token. "(?<![^ ])" and "(?![^ ])" make
# the matches whole tokens.
_INT_TERM = r"(?<![^ ])[+-]?[0-9]+(?: (?:" + _UNIT_ALT + r")(?![^ ])|$)"
_DEC_TERM = r"(?<![^ ])[+-]?[0-9]+(?:,[0-9]+)?(?: (?:" + _UNIT_ALT + r")(?![^ ])|$)"


def normalise_spaces(c: Column) -> Column:
    """Strip Unicode whitespace at both ends and turn inner runs into one space."""
    return F.regexp_replace(strip_ws(c), WS_CLASS + "+", " ")


def _unit_of(token: Column) -> Column:
    expr = F.lit(1).cast("bigint")
    for word, factor in PRICE_UNITS.items():
        expr = F.when(token == word, F.lit(factor).cast("bigint")).otherwise(expr)
    return expr


def parse_price(c: Column) -> Column:
    """Worded Vietnamese price to whole đồng (bigint).

    '3 tỷ 500 triệu' is 3,500,000,000. Tokens are split on Unicode whitespace; an
    integer token (optional sign, ASCII digits) adds value x unit when the next token
    is a unit and its value when it is the last token; everything else adds nothing.
    Null text gives 0; a term or sum beyond 64 bits gives null.
    """
    terms = F.regexp_extract_all(normalise_spaces(c), F.lit(_INT_TERM), 0)

    def add(acc: Column, term: Column) -> Column:
        parts = F.split(term, " ")
        value = F.get(parts, 0).try_cast("bigint")
        unit = _unit_of(F.get(parts, 1))
        return F.try_add(acc, F.try_multiply(value, unit))

    total = F.aggregate(terms, F.lit(0).cast("bigint"), add)
    return F.when(c.isNull(), F.lit(0).cast("bigint")).otherwise(total)


def parse_price_decimal(c: Column) -> Column:
    """Like ``parse_price`` but a number may carry one decimal comma ('2,5 tỷ').

    Each term is the exact product truncated toward zero to whole đồng. Units are
    powers of ten, so the product is formed by moving the decimal point on the digit
    string (nine fractional digits suffice for the largest unit); '.' is not a
    decimal mark.
    """
    terms = F.regexp_extract_all(normalise_spaces(c), F.lit(_DEC_TERM), 0)

    def add(acc: Column, term: Column) -> Column:
        parts = F.split(term, " ")
        token = F.get(parts, 0)
        unit_digits = _unit_digits(F.get(parts, 1))
        sign = F.regexp_extract(token, r"^([+-]?)", 1)
        int_part = F.regexp_extract(token, r"^[+-]?([0-9]+)", 1)
        frac = F.rpad(F.substring(F.regexp_extract(token, r",([0-9]+)$", 1), 1, 9), 9, "0")
        nano = F.concat(int_part, frac)
        kept = F.substring(nano, F.lit(1), F.length(nano) - (F.lit(9) - unit_digits))
        return F.try_add(acc, F.concat(sign, kept).try_cast("bigint"))

    total = F.aggregate(terms, F.lit(0).cast("bigint"), add)
    return F.when(c.isNull(), F.lit(0).cast("bigint")).otherwise(total)


def _unit_digits(token: Column) -> Column:
    expr = F.lit(0)
    for word, factor in PRICE_UNITS.items():
        expr = F.when(token == word, F.lit(len(str(factor)) - 1)).otherwise(expr)
    return expr


def area_from_digits(c: Column) -> Column:
    """Area as float from the ASCII digits of the text; '' and null give null."""
    return digits_only(c).try_cast("float")


def area_decimal(c: Column, number_type: str = "float") -> Column:
    """First number of the text with an optional decimal comma, as ``number_type``.

    '52,5 m²' is 52.5 and '50 m2' is 50; text without a digit gives null.
    """
    number = F.regexp_extract(c, r"[0-9]+(?:,[0-9]+)?", 0)
    return F.nullif(F.replace(number, F.lit(","), F.lit(".")), F.lit("")).try_cast(number_type)


def rooms_from_digits(c: Column) -> Column:
    """Room count as int from the ASCII digits; '' and values beyond int give null."""
    return digits_only(c).try_cast("int")


def parse_posted_date(c: Column, fmt: str = "dd/MM/yyyy") -> Column:
    """Strict day-first date: exactly dd/MM/yyyy and a real calendar date, else null."""
    shaped = c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z")
    return F.when(shaped, F.try_to_date(c, fmt))
