"""Parse raw lines into typed orders. All transforms are shuffle-free and support batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import clock, keys, lines

ACCEPTED = "accepted"
SKIPPED = "skipped"
REJECT_REASONS = ("too_few_fields", "bad_timestamp", "bad_price")

# Format written by the faulty producer: no product, and no delimiter between the first two fields.
_MISSING_DELIMITER_FIELDS = (
    "ts_ms",
    "consumer",
    "price",
    "country",
    "province",
    "city",
)
_MISSING_DELIMITER_PATTERN = r'\A"[^" ]*+""[^" ]*+"(?: "[^" ]*+"){4}\z'

_TOKENS_COLUMN = "_tokens"


def drop_empty_records(messages: DataFrame) -> DataFrame:
    """Drop rows whose ``line`` is null or empty."""
    return messages.filter(~lines.is_blank("line"))


def classify_lines(messages: DataFrame) -> DataFrame:
    """Parse each ``line`` into the seven order fields and add a ``status`` column.

    The status is ``skipped`` for a blank line, the first of ``REJECT_REASONS`` that applies, or
    else ``accepted``. The parsed fields are only valid for accepted lines.
    """
    status = F.expr(f"""CASE WHEN line IS NULL OR line = '' THEN '{SKIPPED}'
                 WHEN size({_TOKENS_COLUMN}) < {len(lines.ORDER_FIELDS)} THEN 'too_few_fields'
                 WHEN ts_ms IS NULL THEN 'bad_timestamp'
                 WHEN price IS NULL THEN 'bad_price'
                 ELSE '{ACCEPTED}' END""")
    parsed = _parse_fields(messages, lines.split_fields("line"), lines.ORDER_FIELDS)
    return parsed.withColumn("status", status).drop(_TOKENS_COLUMN)


def is_accepted() -> Column:
    """Return a predicate matching classified lines that are valid orders."""
    return F.expr(f"status = '{ACCEPTED}'")


def is_rejected() -> Column:
    """Return a predicate matching classified lines that are non-empty but malformed."""
    return F.expr(f"status IN {REJECT_REASONS}")


def parse_orders(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Replace ``line`` with its parsed order fields, dropping blank and malformed lines.

    Identical lines are not deduplicated. With ``strict``, a malformed line fails the query.
    """
    condition = is_accepted()
    if strict:
        error_message = F.concat_ws(
            ": ", F.lit("unreadable order line"), "status", "line"
        )
        condition = F.when(is_rejected(), F.raise_error(error_message)).otherwise(
            condition
        )
    return classify_lines(messages).filter(condition).drop("line", "status")


def get_rejected_lines(classified: DataFrame, *id_cols: str) -> DataFrame:
    """Return the rejected lines with their ``id_cols``, token count and rejection reason."""
    return classified.filter(is_rejected()).select(
        *id_cols,
        "line",
        lines.count_tokens("line").alias("token_count"),
        F.col("status").alias("reason"),
    )


def parse_missing_delimiter_lines(messages: DataFrame) -> DataFrame:
    """Parse the faulty producer's six-field lines and drop all other rows."""
    malformed = messages.filter(
        F.col("line").contains('""') & F.col("line").rlike(_MISSING_DELIMITER_PATTERN)
    )
    stripped_line = F.substr("line", F.lit(2), F.length("line") - 2)
    parsed = _parse_fields(
        malformed, F.split(stripped_line, '" ?"'), _MISSING_DELIMITER_FIELDS
    )
    return parsed.filter(F.isnotnull("ts_ms") & F.isnotnull("price")).drop(
        "line", _TOKENS_COLUMN
    )


def filter_valid_orders(orders: DataFrame) -> DataFrame:
    """Keep typed orders with a non-null price and a timestamp that the line format supports."""
    return orders.filter(F.isnotnull("price") & clock.is_valid_time("ts_ms"))


def add_time_buckets(orders: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add ``event_time`` and the order's day, hour and minute keys in time zone ``zone``."""
    return orders.withColumns(
        {
            "event_time": F.timestamp_millis("ts_ms"),
            "day_key": clock.day_key("ts_ms", zone),
            "hour_key": clock.hour_key("ts_ms", zone),
            "minute_key": clock.minute_key("ts_ms", zone),
        }
    )


def add_day_key(orders: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add ``day_key``, the grouping key for daily totals."""
    return orders.withColumn("day_key", clock.day_key("ts_ms", zone))


def add_region_hour_key(orders: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add ``hour_key`` and ``region_hour_key``, the grouping key for totals by city and hour."""
    hourly = orders.withColumn("hour_key", clock.hour_key("ts_ms", zone))
    return hourly.withColumn("region_hour_key", keys.region_hour_key("hour_key"))


def _parse_fields(
    df: DataFrame, tokens: Column, field_names: tuple[str, ...]
) -> DataFrame:
    """Map tokens to named columns and parse ``ts_ms`` and ``price``; invalid numbers become null.

    The numeric fields go through a single-row generator to block predicate pushdown. Otherwise
    Catalyst would inline the whole tokenising expression into each predicate on the fields.
    """
    field_exprs = {
        name: f"get({_TOKENS_COLUMN}, {position})"
        for position, name in enumerate(field_names)
    }
    numeric_fields = F.struct(
        lines.parse_integer(field_exprs["ts_ms"]).alias("ts_ms"),
        lines.parse_price(field_exprs["price"]).alias("price"),
    )
    field_exprs |= {
        "ts_ms": f"if(ts_ms BETWEEN 0 AND {clock.MAX_TS_MS}, ts_ms, NULL)",
        "price": "price",
    }
    return (
        df.withColumn(_TOKENS_COLUMN, tokens)
        .select("*", F.inline(F.array(numeric_fields)))
        .selectExpr(
            "* EXCEPT (ts_ms, price)",
            *(f"{field_exprs[name]} AS {name}" for name in field_names),
        )
    )
