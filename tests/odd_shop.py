"""Generate small test tables covering edge cases and malformed input.

All data is synthetic, including the corrupted payloads. Values are drawn from small pools, so ties and duplicates
are common. Keys are skewed: one user, one product and one message each account for about a third of their table's rows.
"""

import json
import math
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from itemflow.functions.times import (
    DAY,
    MIN_TIMESTAMP_MICROS,
    HOUR,
    MAX_TIMESTAMP_MICROS,
    MINUTE,
)
from itemflow.plans import inputs
from itemflow.schemas import (
    BIGINT,
    DELIVERY,
    DOUBLE,
    FLAT,
    ITEM_FIELDS,
    RECORD,
    RECORD_LINE,
    STRING,
    build_struct,
)
from tests.by_hand import row_id

STORED_PARAMS = (
    "discounts",
    "discountt",
    "error_value",
    "firebase_error",
    "in_stock",
    "installment_price",
    "number_of_installments",
)
BACKFILL_PARAMS = ("delivery_days", "discounts", "in_stock", "seller_rating")
SCHEMAS = {
    inputs.QUEUE: DELIVERY,
    inputs.LINES: RECORD_LINE,
    inputs.RAW: RECORD,
    inputs.ITEM_TABLE: StructType(
        [*FLAT, *build_struct(**dict.fromkeys(STORED_PARAMS, STRING))]
    ),
    inputs.BACKFILL: StructType(
        [
            *build_struct(row_seq=BIGINT),
            *FLAT,
            *build_struct(**dict.fromkeys(BACKFILL_PARAMS, STRING)),
        ]
    ),
}

NEW_YEAR_MICROS = 1_767_225_600_000_000
TEXTS = [
    *(
        None,
        None,
        "",
        "(not set)",
        "null",
        "Shoes",
        "shoes",
        "Shoes ",
        " x",
        "007",
        "1.50",
        "1e3",
        "-0",
        "true",
    ),
    *(
        "Shirt, blue",
        "Shirt (red, blue)",
        "Kit [2]",
        "[new]",
        "a=b",
        "smile :)",
        "(open",
        "{x}",
        "#1",
        "\\N",
    ),
    *(
        'say "hi"',
        "back\\slash",
        "end\\",
        '\\"',
        "tab\there",
        "two\nlines",
        "cr\r\nlf",
        "é",
        "\U0001f600",
        "\uff5e",
    ),
]
DOUBLES = [None, 0.0, -1.5, 9.5, 9.5, 30.0, 1.25e7, 5e-4, math.nan, math.inf, -math.inf]
QUANTITIES = [None, 0, 1, 1, 2, 3, -1, 2**40]
USERS = ["shared"] * 5 + [
    None,
    "",
    "u1",
    "U1",
    "u1 ",
    "u2",
    "u3",
    "u4",
    "u5",
    "\U0001f600",
]
PRODUCTS = ["best"] * 5 + [
    None,
    "",
    "007",
    "7",
    "A",
    "a",
    "B",
    "\uff5e",
    "\U0001f600",
    "__no_item__",
]
EVENTS = [
    *(
        None,
        "PURCHASE",
        "search",
        "view_item_list",
        "select_item",
        "select_promotion",
        "remove_from_cart",
    ),
    *("view_item", "add_to_cart", "purchase") * 3,
    *("begin_checkout", "refund") * 2,
]
RECEIPT_TIMES = [
    "2026-03-01T10:00:00+00:00",
    "2026-03-01T10:00:00.5+00:00",
    "2026-03-01T10:01:59.999999+00:00",
    "2026-03-01T10:02:00+00:00",
    "2026-03-02T00:30:00+05:30",
    "2026-03-02T23:59:59Z",
    "2026-02-30T10:00:00+00:00",
    "2026-03-01T24:00:00Z",
    " 2026-03-01T10:00:00Z",
    "soon",
    "",
]
PARAM_KEYS = [
    *(
        None,
        "",
        "in_stock",
        "In_Stock",
        "discounts",
        "discountt",
        "totalPrice",
        "totalprice",
        "_el",
        "price",
        "id",
    ),
    *("a.b", "a b", "a`b", "it's", "${x}", "é", "params", "event_day", "count"),
]
PARAM_CELLS = [
    None,
    None,
    "",
    "0",
    "1",
    "true",
    "false",
    "12",
    "0012",
    "49.19",
    "n/a",
    "E1",
    "E2",
]
EDGE_CASE_ITEMS = [
    *("", " ", "[]", "[ ]", "[,]", "[null]", "[{}]", "[{},]", "[7]", "[[]]"),
    *("unavailable", "{item_id=A}", "null", "12"),
    "[{coupon=x), item_id=P1}]",
    "[{coupon=(x}, {coupon=x)}]",
    "[{item_id=A, item_id=null, price=1, price=2}]",
    "\u00a0[ { item_id = A ,\u2003price = +.5e1 , , } , null ]\n",
    "[{item_name=[a, 1.50, {k=true}], price=cheap, quantity=2.0, colour=red}]",
    "[{quantity=9223372036854775808, price=-0, item_name=123456789012345678901234567890}]",
    "[{price=3, item_id=B, item_params=[{value={int_value=1.5, unit=kg}, key=k, note=x}, null]}]",
    "[{item_params=[{key=a, value={int_value=1}, value={double_value=2}}]}]",
    "[{item_params=[{key=a}], item_params=none}, {item_params=[{key=a, value=3}, {key=b, value={}}]}]",
    '[{"item_id": "A", "note": "a=b"}]',
    *(None, 7, True, {}, {"item_id": "A"}, [], [None], [{}], [7, {"colour": 1}], [[]]),
    [
        {
            "item_id": 7,
            "item_name": {"a": [1.5, None]},
            "price": "9",
            "quantity": 2.0,
            "item_params": {},
        }
    ],
    [{"price": "NaN", "item_refund": "Infinity"}],
    [{"price": "", "quantity": "", "item_params": ""}],
    [
        {
            "item_name": 12500000.0,
            "item_brand": False,
            "Price": 1,
            "item_params": [{"key": 1, "value": {"unit": None}}],
        }
    ],
]
EDGE_CASE_BODIES = [
    *(
        "",
        " ",
        "{}",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"user_id": "u1"}]',
        "<html>",
        "{'user_id': 'u1'}",
    ),
    '{"user_id": "u1"} trailing',
    '{"user_id": "u1"}{"user_id": "u2"}',
    ' {"user_id": "u1"}\n',
    '{"user_id": "u1",}',
    '{"user_id": "u1", "user_id": null, "items": "[{item_id=A}]", "items": [{"item_id": "B"}]}',
    '{"event_timestamp": "5", "user_id": 1.50, "event_name": ["a", {"b": 1e3}], "Platform": "WEB"}',
    '{"event_timestamp": 1, "event_timestamp": 2.0}',
    '{"event_timestamp": 9223372036854775808, "_error": "x", "_seal": 1}',
]
INSERTIONS = [
    *(
        "",
        " ",
        " ",
        "\t",
        "\n",
        "\u00a0",
        "\u2003",
        "\x1e",
        "\x1f",
        "\x00",
        '"',
        "\\",
        "$1",
        *",,=()[]{}",
    ),
    *(
        ", null",
        "null",
        "(not set)",
        ", blue",
        "(a, b=c, d)",
        "[1, 2]",
        "{k=v}",
        "+",
        "0",
        ".",
        "e5",
        "NaN",
    ),
    *(
        ", price=3",
        ", item_id=null",
        ", key=k",
        ", value=null",
        ", value={}",
        ", item_params=[]",
        ", colour=red",
    ),
]


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, inputs.table_path(str(data_dir), name))
    return str(data_dir)


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    item_rows = list(
        {
            row["id"]: row
            for row in (_random_item_row(rng, STORED_PARAMS) for _ in range(1500))
        }.values()
    )
    backfill_rows = [
        _random_item_row(rng, BACKFILL_PARAMS) for _ in range(200)
    ] + item_rows[:40]
    for row in rng.sample(backfill_rows[:200], 60):
        row[rng.choice(["id", "id", "message_id", "received_at"])] = None
    return {
        inputs.QUEUE: _random_deliveries(rng),
        inputs.LINES: [
            {"line_id": i, "line_text": text}
            for i, text in enumerate(_random_lines(rng))
        ],
        inputs.RAW: [_random_record(rng, f"m{i}") for i in range(0, 600, 2)],
        inputs.ITEM_TABLE: item_rows,
        inputs.BACKFILL: [{**row, "row_seq": i} for i, row in enumerate(backfill_rows)],
    }


def fuzz_deliveries(count: int, seed: int = 0) -> list[dict]:
    """Generate deliveries with randomly mutated items text or bodies, covering valid and invalid input for each parsing rule."""
    rng = Random(seed)

    def mutate(text: str, num_edits: int) -> str:
        for _ in range(num_edits):
            delimiter_boundaries = [
                i + offset
                for i, char in enumerate(text)
                if char in "{}[],=:"
                for offset in (0, 1)
            ]
            position = rng.choice([0, len(text), *delimiter_boundaries])
            text = (
                text[:position]
                + rng.choice(INSERTIONS)
                + text[position + rng.choice([0, 0, 0, 1]) :]
            )
        return text

    def generate_body() -> str:
        fields = _random_json_body(rng)
        if rng.random() < 0.85:
            fields["items"] = mutate(
                as_items_text((fields["items"] or [])[:2]), rng.randrange(3)
            )
        return mutate(json.dumps(fields), rng.random() < 0.1)

    envelope = {"message_id": "m", "received_at": RECEIPT_TIMES[0], "poll_id": 0}
    return [
        envelope | {"raw_body": generate_body(), "receipt_handle": f"h{i}"}
        for i in range(count)
    ]


def as_items_text(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ", ".join(
                f"{name}={as_items_text(child)}" for name, child in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ", ".join(map(as_items_text, value)) + "]"
    return "null" if value is None else str(value)


def _random_event(rng: Random) -> dict:
    typical_timestamp = (
        NEW_YEAR_MICROS
        + rng.choice([0, 0, 1, 7, 8, 28]) * DAY
        + rng.randrange(5) * 30 * MINUTE
    )
    edge_case_timestamp = rng.choice(
        [
            None,
            -1,
            -HOUR,
            MIN_TIMESTAMP_MICROS,
            MIN_TIMESTAMP_MICROS - 1,
            MAX_TIMESTAMP_MICROS,
            MAX_TIMESTAMP_MICROS + 1,
            -(2**63),
            2**63 - 1,
        ]
    )
    return {
        "event_timestamp": (
            typical_timestamp + rng.choice([0, 0, 1])
            if rng.random() < 0.9
            else edge_case_timestamp
        ),
        "user_id": rng.choice(USERS),
        "event_name": rng.choice(EVENTS),
        "platform": rng.choice([None, "", "WEB", "WEB", "web", "IOS"]),
        "replay_timestamp": rng.choice(RECEIPT_TIMES) if rng.random() < 0.3 else None,
    }


def _random_item_fields(
    rng: Random, doubles: list = DOUBLES, filled: float = 0.6
) -> dict:
    pools = {STRING: TEXTS, DOUBLE: doubles, BIGINT: QUANTITIES}
    fields = {
        name: rng.choice(pools[data_type])
        for name, data_type in ITEM_FIELDS.items()
        if rng.random() < filled
    }
    return fields | {"item_id": rng.choice(PRODUCTS)}


def _random_item(rng: Random, doubles: list) -> dict | None:
    def generate_param() -> dict | None:
        variants = {
            "string_value": TEXTS,
            "int_value": QUANTITIES,
            "float_value": doubles,
            "double_value": doubles,
        }
        value = {
            name: rng.choice(pool)
            for name, pool in variants.items()
            if rng.random() < 0.3
        }
        return rng.choice(
            [None, *[{"key": rng.choice(PARAM_KEYS), "value": value or None}] * 9]
        )

    params = rng.choice(
        [None, *[[generate_param() for _ in range(rng.randrange(5))]] * 4]
    )
    return rng.choice(
        [
            None,
            *[_random_item_fields(rng, doubles, filled=0.2) | {"item_params": params}]
            * 9,
        ]
    )


def _random_body(rng: Random, doubles: list = DOUBLES) -> dict:
    items = [_random_item(rng, doubles) for _ in range(rng.choice([0, 1, 1, 1, 2, 6]))]
    return _random_event(rng) | {"items": items if rng.random() < 0.9 else None}


def _random_json_body(rng: Random) -> dict:
    return _random_body(
        rng, [value for value in DOUBLES if value is None or math.isfinite(value)]
    )


def _random_record(rng: Random, message_id: str) -> dict:
    body = _random_body(rng) if rng.random() < 0.95 else rng.choice([None, {}])
    return {
        "message_id": message_id,
        "received_at": rng.choice(RECEIPT_TIMES),
        "body": body,
    }


def _random_item_row(rng: Random, param_names: tuple[str, ...]) -> dict:
    message_id = f"m{rng.randrange(400)}"
    item = _random_item_fields(rng)
    # Seed with the message ID so that most rows of a message share the same event fields.
    event_rng = Random(message_id) if rng.random() < 0.9 else rng
    key = (
        row_id(message_id, item["item_id"])
        if rng.random() < 0.9
        else f"stray-{rng.random()}"
    )
    param_values = (
        {name: rng.choice(PARAM_CELLS) for name in param_names}
        if rng.random() < 0.8
        else {}
    )
    return (
        {
            "id": key,
            "message_id": message_id,
            "received_at": event_rng.choice(RECEIPT_TIMES),
        }
        | _random_event(event_rng)
        | item
        | param_values
    )


def _random_deliveries(rng: Random) -> list[dict]:
    bodies = EDGE_CASE_BODIES + [
        json.dumps(_random_event(rng) | {"items": items}) for items in EDGE_CASE_ITEMS
    ]
    message_ids = [f"odd{i}" for i in range(len(bodies))]
    for _ in range(300):
        body = _random_json_body(rng)
        if rng.random() < 0.7:
            body["items"] = as_items_text(body["items"])
        text = json.dumps(body, ensure_ascii=rng.random() < 0.5)
        bodies.append(text if rng.random() < 0.95 else text[: rng.randrange(len(text))])
        message_ids.append(
            rng.choice(["m0", f"m{rng.randrange(80)}", f"m{rng.randrange(80)}"])
        )
    rows = [
        {
            "message_id": message_id,
            "received_at": rng.choice(RECEIPT_TIMES),
            "raw_body": body,
            "receipt_handle": f"h{rng.random()}",
            "poll_id": rng.randrange(-3, 60),
        }
        for message_id, body in zip(message_ids, bodies)
    ]
    return rows + rng.choices(rows, k=40)


def _random_lines(rng: Random) -> list[str]:
    bodies = [_random_json_body(rng) for _ in range(120)]
    bodies += [*({"items": items} for items in EDGE_CASE_ITEMS), None, 7, "text", []]
    records = [
        {
            "message_id": rng.choice(
                [None, 7, f"m{rng.randrange(20)}", f"m{i}", f"m{i}"]
            ),
            "received_at": rng.choice([None, *RECEIPT_TIMES]),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]
    lines = [json.dumps(record, ensure_ascii=False) for record in records]
    malformed_lines = [text for text in EDGE_CASE_BODIES if "\n" not in text] + [
        "\t",
        "\u2003",
        lines[0][:40],
        f"[{lines[1]}]",
    ]
    return lines + lines[:5] + malformed_lines
