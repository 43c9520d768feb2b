"""Parse and format order lines: seven double-quoted fields separated by single spaces.

Quoting does not escape anything. The parser strips quotes before splitting, so the format is not
CSV and a field cannot contain a space, a quote or a line break.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.clock import MAX_TS_MS
from tillstream.functions.money import PRICE_TYPE

# Order fields, listed by their position in a line.
ORDER_FIELDS = (
    "ts_ms",
    "consumer",
    "product_name",
    "price",
    "country",
    "province",
    "city",
)
TEXT_FIELDS = ("consumer", "product_name", "country", "province", "city")

# Spark's casts accept whitespace and non-ASCII digits, so validate tokens before casting.
_INTEGER = r"\A[+-]?[0-9]++\z"
_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_DECIMAL = rf"\A{_MANTISSA}\z"
_SCIENTIFIC_DECIMAL = rf"\A{_MANTISSA}[eE][+-]?[0-9]++\z"
_PRICE_DIGITS = 18

_UNSAFE_IN_FIELD = r'[ "\r\n]'


def is_blank(line: str) -> Column:
    """Return whether a line is null or empty. A line of spaces is not considered blank."""
    return F.expr(f"{line} IS NULL OR {line} = ''")


def split_fields(line: str) -> Column:
    """Split a line into its first seven tokens, followed by any unsplit remainder."""
    return F.expr(f"split({_strip_quotes_sql(line)}, ' ', {len(ORDER_FIELDS) + 1})")


def count_tokens(line: str) -> Column:
    """Count the tokens in a line, excluding trailing empty tokens."""
    return F.expr(
        f"if({_strip_quotes_sql(line)} = '', 0, size(split({_strip_quotes_sql(line)}, ' ')))"
    )


def parse_integer(token: str, data_type: str = "bigint") -> Column:
    """Parse an optionally signed ASCII integer. Return null on invalid input or overflow."""
    return F.expr(
        f"if({token} RLIKE r'{_INTEGER}', try_cast({token} AS {data_type}), NULL)"
    )


def parse_price(token: str) -> Column:
    """Parse a price, rounding to cents with ties away from zero. Return null if it is invalid.

    Extreme exponents are handled without a cast, which would expand ``1e-999999999`` in full.
    """
    mantissa = f"substring_index(lower({token}), 'e', 1)"
    exponent = f"try_cast(substring_index(lower({token}), 'e', -1) AS double)"
    max_exponent = f"(length({token}) + {_PRICE_DIGITS})"
    return F.expr(
        f"""CASE WHEN {token} RLIKE r'{_PLAIN_DECIMAL}' THEN try_cast({token} AS {PRICE_TYPE})
                 WHEN {token} NOT RLIKE r'{_SCIENTIFIC_DECIMAL}' THEN NULL
                 WHEN {mantissa} NOT RLIKE '[1-9]' OR {exponent} < -{max_exponent} THEN 0
                 WHEN {exponent} <= {max_exponent} THEN try_cast({token} AS {PRICE_TYPE}) END"""
    )


def format_order_line() -> Column:
    """Serialize an order row as a line. Check :func:`get_serialization_error` first."""
    fields = ", ".join(f"string({name})" for name in ORDER_FIELDS)
    return F.expr(f"""concat('"', concat_ws('" "', {fields}), '"')""")


def get_serialization_error() -> Column:
    """Return the reason an order cannot round-trip through the line format, or null if it can."""
    any_null = " OR ".join(f"{name} IS NULL" for name in ORDER_FIELDS)
    all_text = " || ".join(TEXT_FIELDS)
    return F.expr(
        f"""CASE WHEN {any_null} THEN 'null_field'
                 WHEN ts_ms NOT BETWEEN 0 AND {MAX_TS_MS} THEN 'bad_timestamp'
                 WHEN city = '' THEN 'empty_city'
                 WHEN {all_text} RLIKE r'{_UNSAFE_IN_FIELD}' THEN 'unsafe_character' END"""
    )


def _strip_quotes_sql(line: str) -> str:
    return f"""rtrim(replace({line}, '"'))"""
