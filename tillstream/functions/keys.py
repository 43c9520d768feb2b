"""Key expressions for totals, lookup requests, addresses and topic partitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.lines import parse_integer

# Composite key: all three columns are needed to identify a location.
LOCATION_COLUMNS = ("country", "province", "city")


def region_hour_key(hour_key: str) -> Column:
    """Build the ``city_province_country_yyyyMMddHH`` key from a row's location columns.

    Names may contain underscores, so the key is opaque and cannot be parsed back into a location.
    """
    return F.expr(f"concat_ws('_', city, province, country, {hour_key})")


def extract_hour_key(key: str) -> Column:
    """Return the ``yyyyMMddHH`` suffix of a region-hour key, or an empty string if it has none."""
    return F.regexp_extract(key, r"_([0-9]{10})\z", 1)


def split_request_keys(args: str) -> Column:
    """Split request arguments on spaces, dropping empty tokens and keeping duplicates."""
    return F.expr(f"array_remove(split(coalesce({args}, ''), ' '), '')")


def address_pieces(address: str) -> Column:
    """The untrimmed pieces of ``country,province,city``, followed by the rest if there is one."""
    return F.split(address, ",", len(LOCATION_COLUMNS) + 1)


def parse_key_suffix(key: str) -> Column:
    """Parse the 32-bit integer after a key's last dot, used for partition routing.

    Return 0 for a key with no dot after its first character, and null for a null key or an
    invalid suffix.
    """
    suffix = parse_integer(f"substring_index({key}, '.', -1)", "int")
    return F.when(F.expr(f"locate('.', {key}, 2) = 0"), 0).otherwise(suffix)
