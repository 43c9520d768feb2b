"""Sample data for tests. All rows, including the malformed lines, are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.clock import DAY_MS, HOUR_MS, MAX_TS_MS, MINUTE_MS
from tillstream.sources.tables import SCHEMAS

# 2023-12-25 00:00:00 UTC.
START_MS = 1_703_462_400_000

# Lines 2 and 3 straddle midnight in Shanghai, 5 and 6 are identical, and 8 arrives 16 hours late.
SAMPLE_ORDER_LINES = [
    '"1647273590000" "Ada" "Kite" "12.50" "岚国" "东屿" "云港"',
    '"1647273599999" "Ben" "Kite" "12.50" "岚国" "东屿" "云港"',
    '"1647273600000" "林川" "Kite" "12.50" "岚国" "东屿" "云港"',
    '"1647327600000" "Cleo" "Drum" "80.00" "岚国" "南岭" "石桥"',
    '"1647327625000" "白露" "风筝线" "7.25" "岚国" "南岭" "石桥"',
    '"1647327625000" "白露" "风筝线" "7.25" "岚国" "南岭" "石桥"',
    '"1647331200000" "Dov" "雨伞" "3.10" "岚国" "南岭" "石桥"',
    '"1647273595000" "Ada" "杯垫" "0.99" "岚国" "北原" "柳湾"',
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp": pa.timestamp("us", tz="UTC"),
}

# The last two products sort in opposite orders by code point and by UTF-16 code unit.
_PRODUCTS = ["lamp"] * 6 + ["Lamp", "mat", "kettle", "", "风扇", "Ｖ", "🍵"]
_CONSUMERS = (
    ["guest"] * 3 + ["ada"] * 8 + ["", "Ada", "林川"] + [f"c{n}" for n in range(12)]
)
# The second and third distinct places produce the same concatenated key.
_PLACES = [("X", "P", "hub")] * 3 + [
    ("X", "a_b", "c"),
    ("X", "b", "c_a"),
    ("X", "P", "Hub"),
    ("X", "Q", "hub"),
    ("", "", "lone"),
    ("国", "省", "市"),
]
_PRICES = [
    "10.00",
    "10.00",
    "-10.00",
    "0.00",
    "0.50",
    "-0.05",
    "19.99",
    "9999999999999999.99",
]
_MESSAGE_KEYS = [
    None,
    "",
    "17",
    "gate.7",
    "gate.7",
    "till.-5",
    ".5",
    "..5",
    "a.",
    "a.b",
    "a. 1",
]


def to_utc_datetime(epoch_ms: int) -> datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=epoch_ms)


def make_order_line(
    ts_ms, consumer="ada", product="lamp", price="1.00", place=("X", "P", "hub")
) -> str:
    """Format an order as a line of quoted, space-separated fields."""
    return " ".join(f'"{field}"' for field in (ts_ms, consumer, product, price, *place))


def messages(
    lines: list[str | None], first_id: int = 0, received_ms: int = START_MS
) -> list:
    """Build one ``order_messages`` row per line."""
    return [
        (first_id + n, None, line, 0, to_utc_datetime(received_ms))
        for n, line in enumerate(lines)
    ]


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema string."""
    fields = [field.split(" ") for field in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from rows; ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def add_input_file(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Atomically add a file to an input table, so a running stream never reads a partial file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[table_name]), table_dir / f"_{file_name}"
    )
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


@cache
def awkward_shop() -> dict[str, list[tuple]]:
    """Generate rows for every table, with low cardinality so ties and boundary cases are common."""
    rng = random.Random(7)
    tables = {
        "order_messages": [_random_message(rng, n) for n in range(-20, 700)],
        "order_history": _add_duplicates(
            rng, [_random_historical_order(rng) for _ in range(900)]
        ),
        "checkouts": [_random_checkout(rng, n) for n in range(150)],
        "batch_deliveries": _add_duplicates(rng, _random_deliveries(rng)),
        "seller_sales": _add_duplicates(
            rng, [_random_sale(rng, n) for n in range(200)]
        ),
        "stored_totals": _random_writes(rng),
        "lookup_requests": [_random_request(rng, n) for n in range(200)],
        "product_catalog": [
            ("lamp", Decimal("10.00")),
            ("mat", Decimal("10.00")),
            ("风扇", Decimal("0.50")),
            ("big mat", Decimal("19.99")),
            ("unsold", Decimal("3.00")),
        ],
        "address_book": [
            (a,) for a in ["X,P,hub", "X,P,hub", "X,b", ",,lone,x", "Y,idle,z", "X"]
        ],
    }
    resubmissions = enumerate(rng.choices(tables["checkouts"], k=60), start=1000)
    tables["checkouts"] += [
        (checkout_id, *row[1:]) for checkout_id, row in resubmissions
    ]
    tables["lookup_requests"].append(
        (-(2**63), "product_volume", "lamp", to_utc_datetime(-1))
    )
    return tables


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.04 else value


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_boundary_ms(rng: random.Random) -> int:
    """Return a timestamp at or near a day, hour, session or sliding window boundary."""
    offset_ms = rng.choice(
        [0, 0, 0, 30 * MINUTE_MS, HOUR_MS, 23 * HOUR_MS, DAY_MS, -DAY_MS]
    )
    return (
        START_MS + offset_ms + 20_000 * rng.randint(-4, 4) + rng.choice([0, 0, -1, 1])
    )


def _random_order_line(rng: random.Random, ts_ms: int) -> str:
    consumer = rng.choice(_CONSUMERS)
    product = rng.choice(_PRODUCTS)
    price = rng.choice(_PRICES)
    place = rng.choice(_PLACES)
    valid_line = make_order_line(ts_ms, consumer, product, price, place)
    missing_delimiter = (
        f'"{ts_ms}""{consumer}" "{price}" "X" "P" "{rng.choice(["hub", ""])}"'
    )
    edge_case_ts = rng.choice(
        [0, MAX_TS_MS, MAX_TS_MS + 1, -1, f"+0{ts_ms}", "x", 2**63 - 1, "1\n"]
    )
    edge_case_price = rng.choice(["1.005", "-.5", "1.25e1", "NaN", "1e16", "", "1,5"])
    edge_cases = [
        None,
        "",
        " ",
        valid_line[:30],
        valid_line.replace('"', ""),
        valid_line + " more  ",
        valid_line + "\r\n",
    ]
    edge_cases += [
        missing_delimiter,
        missing_delimiter,
        make_order_line(edge_case_ts),
        make_order_line(edge_case_ts),
        make_order_line(ts_ms, price=edge_case_price),
    ]
    return valid_line if rng.random() < 0.8 else rng.choice(edge_cases)


def _random_message(rng: random.Random, message_id: int) -> tuple:
    ts_ms = _random_boundary_ms(rng)
    received_ms = ts_ms + rng.choice(
        [0, 0, 1, -500, 60_000, 80_000, 120_000, HOUR_MS, DAY_MS]
    )
    received_at = to_utc_datetime(received_ms) + timedelta(
        microseconds=rng.choice([0, 0, 999])
    )
    batch_id = (received_ms - START_MS) // MINUTE_MS
    return (
        message_id,
        rng.choice(_MESSAGE_KEYS),
        _random_order_line(rng, ts_ms),
        batch_id,
        received_at,
    )


def _random_historical_order(rng: random.Random) -> tuple:
    # DST ends in New York 50 days before START_MS, so 05:00 and 06:00 UTC are both 01:00 local time.
    days_ago = rng.choice([50, rng.randint(1, 60), rng.randint(1, 20)])
    ts_ms = START_MS - days_ago * DAY_MS + rng.choice([0, -1, 5 * HOUR_MS, 6 * HOUR_MS])
    if rng.random() < 0.04:
        ts_ms = rng.choice([0, -1, MAX_TS_MS, MAX_TS_MS + 1, 2**63 - 1, -(2**63)])
    product = rng.choice(
        [*_PRODUCTS, "big mat", 'a"b', "a\nb", "a\tb", f"p{rng.randint(0, 30)}"]
    )
    order = (ts_ms, rng.choice(_CONSUMERS), product, Decimal(rng.choice(_PRICES)))
    return tuple(_maybe_null(rng, value) for value in (*order, *rng.choice(_PLACES)))


def _random_checkout(rng: random.Random, checkout_id: int) -> tuple:
    edge_case_addresses = [
        None,
        "",
        "X,P",
        "X,P,",
        "X,P,hub,4",
        "X, P,hub",
        "X，P，hub",
        "X,b",
    ]
    address = rng.choice([*map(",".join, _PLACES), *edge_case_addresses])
    return checkout_id, *_random_historical_order(rng)[:3], address


def _random_deliveries(rng: random.Random) -> list[tuple]:
    lines = [_random_order_line(rng, _random_boundary_ms(rng)) for _ in range(80)]
    rows = [
        (message_id, batch_id, attempt, lines[message_id])
        for batch_id in range(7)
        for attempt in range(1, rng.randint(2, 4))
        for message_id in rng.sample(range(10 * batch_id, 10 * batch_id + 14), 9)
    ]
    # The last attempt of batch 0 contains no orders but still supersedes the earlier attempts.
    return [*rows, (999, 0, 9, None)]


def _random_sale(rng: random.Random, sale_id: int) -> tuple:
    seller = rng.choice(
        ["big"] * 8 + ["Big", " big", "", "铺"] + [f"s{rng.randint(0, 40)}"] * 8
    )
    sale = (
        seller,
        Decimal(rng.choice(_PRICES)),
        to_utc_datetime(_random_boundary_ms(rng)),
    )
    return sale_id, *(_maybe_null(rng, value) for value in sale), rng.randint(-3, 6)


def _random_writes(rng: random.Random) -> list[tuple]:
    keys = [
        ("day_sales", "20231225"),
        ("day_sales", "20010101"),
        ("region_hour_sales", "hub_P_X_2023122500"),
        ("region_hour_sales", "c_a_b_X_2023122423"),
        ("region_hour_sales", "20231224"),
        ("seller_total", ""),
        ("seller_total", "gone"),
    ]
    writes = [
        (*rng.choice(keys), rng.randint(-4, 1), _random_boundary_ms(rng))
        for _ in range(150)
    ]
    writes += [
        ("seller_total", "big", 2 - n, _random_boundary_ms(rng)) for n in range(1005)
    ]
    writes += [
        ("seller_total", "new", 0, START_MS + 1),
        ("seller_total", "old", 0, START_MS),
    ]
    write_ids = rng.sample(range(5_000_000), len(writes))
    return [
        (
            write_id,
            store,
            key,
            batch_id,
            Decimal(rng.choice(_PRICES)),
            to_utc_datetime(written_ms),
        )
        for write_id, (store, key, batch_id, written_ms) in zip(write_ids, writes)
    ]


def _random_request(rng: random.Random, request_id: int) -> tuple:
    services = [
        "day_sales",
        "day_orders",
        "region_hour_sales",
        "product_volume",
        "DAY_SALES",
    ]
    keys = ["20231224", "20231225", "20231226", "19700101", "hub_P_X_2023122500"]
    keys += ["c_a_b_X_2023122423", "lamp", "lamp", "🍵", "", "20231225\t20231224", '"']
    args = " ".join(rng.choices(keys, k=rng.randint(0, 14)))
    return (
        request_id,
        rng.choice(services),
        _maybe_null(rng, args),
        to_utc_datetime(_random_boundary_ms(rng)),
    )
