"""Builders for raw export directories used in tests. All rows are synthetic, including the corrupt ones."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from basketlake import tables

DAY_1, DAY_2, DAY_3 = DAYS = date(2026, 1, 12), date(2026, 1, 13), date(2026, 1, 14)
START = datetime(2025, 12, 31, 22, tzinfo=UTC)
RUN_TIME = datetime.fromisoformat("2026-01-20T23:30:00-05:00")
MAX_BIGINT = 2**63 - 1
NAN = float("nan")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_SCHEMAS = {
    **{
        table.export_name: tables.to_ddl(table.bronze_columns).replace("`", "")
        for table in tables.ALL_TABLES
    },
    "csv_lines": tables.CSV_LINES_SCHEMA,
    "catalog_responses": tables.RESPONSES_SCHEMA,
    "api_requests": tables.REQUESTS_SCHEMA,
    "clickstream": tables.CLICK_RECORDS_SCHEMA,
}


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, _SCHEMAS[table_name].split(", "))
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write(export_dir: Path, **rows: list[tuple]) -> str:
    for table_name in _SCHEMAS:
        write_table(
            export_dir / f"{table_name}.parquet", table_name, rows.pop(table_name, [])
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(export_dir)


def make_csv_rows(drop_id: int, file_name: str, *lines: str) -> list[tuple]:
    return [
        (drop_id, file_name, line_number, line)
        for line_number, line in enumerate(lines, 1)
    ]


def make_click(record_id: int, offset_minutes: float = 0, **fields) -> tuple:
    """Build a valid view event ``offset_minutes`` after ``START``, with ``fields`` overriding the defaults.

    Arrival time increases with ``record_id``.
    """
    event = {
        "event_id": f"e{record_id}",
        "user_id": 1,
        "session_id": "s",
        "event_type": "view",
        "product_id": 10,
        "event_ts": (START + timedelta(minutes=offset_minutes)).isoformat(),
    }
    return make_raw_click(record_id, json.dumps(event | fields))


def make_raw_click(record_id: int, payload: str | None) -> tuple:
    return record_id, "key", START + timedelta(seconds=record_id), payload


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with low-cardinality keys, many duplicates and nulls, and boundary-value ids.

    The data is skewed: one user and one product each account for a third of the rows.
    """
    rng = random.Random(7)
    user_ids = [1] * 6 + [*range(2, 10), 0, -5, MAX_BIGINT, None]
    product_ids = (
        [10] * 10 + [11] * 3 + [*range(12, 25), 0, -MAX_BIGINT - 1, MAX_BIGINT, None]
    )
    catalog_product_ids = product_ids[:-6] + product_ids[-3:] + [77]
    order_ids = [*range(90), -1, MAX_BIGINT, None]
    unexpected_eval_sets = ["", "Prior", "prior ", "a/b=c%20", "prior_backfill", None]
    product_names = [
        *[
            "  Organic  Milk  ",
            "ORGANIC\tmilk",
            "Non-Organic Tea",
            "Inorganic Tea",
            "organic2 tea tea",
            "Tea",
        ],
        *["Cre\u0300me\u00a0Brûlée\u00a0", "Мёд 抹茶 🍵", 'Say "hi", \\ bye'],
        *["milk\x0b\r\ntea", "", "%%%", "x" * 600, None],
    ]
    category_names = [
        "Dairy",
        "  DAIRY ",
        "dry  goods\t",
        "Élite",
        "\uffee",
        "🍵",
        "",
        "y" * 250,
        None,
    ]

    def generate_rows(n_rows: int, *column_values) -> list[tuple]:
        rows = [
            tuple(rng.choice(values) for values in (*column_values, DAYS))
            for _ in range(n_rows)
        ]
        return rows + rows[: n_rows // 10]

    def generate_order_lines(n_rows: int) -> list[tuple]:
        return generate_rows(
            n_rows,
            order_ids,
            product_ids,
            [1, 1, 2, 3, 4, 32767, 0, -1, None],
            [0, 0, 0, 1, 1, 1, 2, None],
        )

    def generate_request(request_id: int) -> tuple:
        route = rng.choice(
            ["detail", "listing", "listing", "similar", "health", "DETAIL"]
        )
        filters = [None, None, None, 0, 1, 99]
        pages = [None, 1, 2, 3, 0, -(2**31), 2**31 - 1]
        page_sizes = [None, 1, 2, 5, 1000, 1001, 0, -3]
        return (
            request_id,
            route,
            *map(rng.choice, (product_ids, filters, filters, pages, page_sizes, pages)),
        )

    return {
        "basket_orders": generate_rows(
            200,
            order_ids,
            user_ids,
            ["prior"] * 16 + ["train"] * 4 + ["test"] * 2 + unexpected_eval_sets,
            [*range(1, 12), 0, -2, 2**31 - 1, None],
            [*range(7), 7, None],
            [*range(0, 24, 3), 23, 24, None],
            [0.0, 7.0, 7.1, 30.0, NAN, None],
        ),
        "order_products_prior": generate_order_lines(900),
        "order_products_train": generate_order_lines(500),
        "products": generate_rows(
            50,
            catalog_product_ids,
            product_names,
            [0, 1, 2, 3, 99, None],
            [0, 1, 2, None],
        ),
        "aisles": generate_rows(12, [0, 1, 2, 3, MAX_BIGINT, None], category_names),
        "departments": generate_rows(9, [0, 1, 2, None], category_names),
        "csv_lines": _make_edge_case_deliveries(),
        "catalog_responses": _make_edge_case_responses(),
        "api_requests": [generate_request(request_id) for request_id in range(400)],
        "clickstream": _make_edge_case_clicks(rng, user_ids, product_ids),
    }


def _make_edge_case_deliveries() -> list[tuple]:
    orders_header = ",".join(tables.ORDERS.columns)
    lines_header = ",".join(tables.PRIOR_LINES.columns)
    return [
        *make_csv_rows(
            1,
            "orders.csv",
            *[
                orders_header,
                "1,1,prior,1,0,8,",
                "1,2,prior,1,0,8,",
                ' 2 ,"1",prior,2.00,9,99, 7.5 ',
                "3,1,train,3,0,8,NaN",
            ],
            *[
                "",
                orders_header,
                "4,1,prior_backfill,1.5,40000,,soon",
                "5,1,prior",
                '"6,1,prior,1,0,8,',
                "7,1,prior,1,0,8,,",
            ],
            *[
                f"{MAX_BIGINT},1, prior ,1,0,8,1e1",
                f"{MAX_BIGINT + 1},1,prior,1,0,8,",
                '8,"","",1,0,8,',
                "9, ,prior,1,0,8,1e999",
            ],
        ),
        *make_csv_rows(
            2,
            "orders.csv",
            f"note,{orders_header},order_id",
            '"a, ""b""",1,9,test,1,0,8,,x',
            ",10,9,test,1,0,8,,x",
        ),
        *make_csv_rows(3, "orders.csv", "order_id,User_id", "11,1"),
        *make_csv_rows(
            1,
            "order_products__prior.csv",
            lines_header,
            "1,10,1,0",
            "1,10,2,1",
            "1,11,-4,7",
            "2,10,1,1",
            'x,"1"0,1,0',
        ),
        *make_csv_rows(2, "order_products__prior.csv", '"order_id,product_id', "1,12"),
        *make_csv_rows(3, "order_products__prior.csv", lines_header, "1,13,1,0")[1:],
        *make_csv_rows(4, "order_products__prior.csv", "", "1,14,1,0"),
        *make_csv_rows(
            2,
            "aisles.csv",
            "aisle,aisle_id",
            " Tea\t,1",
            "other,1",
            f"{'é' * 200},2",
            f"{'é' * 201},3",
            ",4",
        ),
        *make_csv_rows(
            1, "departments.csv", "department_id,department", "0,Dairy", "one,Dry"
        ),
        *make_csv_rows(
            1,
            "products.csv",
            *[
                ",".join(tables.PRODUCTS.columns),
                '10,"Milk, 2"" \\",1,0',
                "11,Tea,,",
                "12,Tea,3,9",
                "12,Tea,2,0",
            ],
            *[
                "13,,x,9",
                f"14,{'🍵' * 500},1,0",
                f"15,{'🍵' * 501},1,0",
                '16,12" pizza,1,0',
            ],
        ),
        *make_csv_rows(1, "notes.txt", "not a table", "at all"),
    ]


def _make_edge_case_responses() -> list[tuple]:
    def make_page(total: object, *items: object) -> str:
        return json.dumps({"total": total, "items": items})

    valid_item = {
        "product_id": 1,
        "product_name": "Tea",
        "aisle_id": 1,
        "department_id": 0,
    }
    coercible_item = {
        "product_id": "2",
        "product_name": "",
        "aisle_id": 12.0,
        "department_id": "-3.0",
        "tags": [],
    }
    mistyped_item = {
        "product_id": MAX_BIGINT + 1,
        "product_name": 7,
        "aisle_id": 1.5,
        "department_id": True,
    }
    responses = [
        (1, DAY_1, "products", 1, 200, make_page(9, valid_item)),
        (
            1,
            DAY_1,
            "products",
            1,
            200,
            make_page(9, valid_item, coercible_item, mistyped_item),
        ),
        (1, DAY_1, "products", 1, 200, make_page(9, valid_item)[:-5]),
        (
            1,
            DAY_1,
            "products",
            2,
            200,
            make_page(
                6, valid_item, None, [1], {"Product_ID": 4, "product_name": None}
            ),
        ),
        (1, DAY_1, "products", 3, None, None),
        (
            1,
            DAY_1,
            "aisles",
            1,
            200,
            json.dumps(
                [{"aisle_id": MAX_BIGINT, "aisle": " Tea "}, {"aisle": ["x"]}, "text"]
            ),
        ),
        (1, DAY_1, "departments", 1, 200, "[]"),
        (1, DAY_1, "health", 1, 200, "[1]"),
        (2, DAY_1, "products", 1, 200, make_page(1, valid_item)),
        (2, DAY_2, "products", 1, 200, make_page(5, valid_item)),
        (2, DAY_2, "aisles", 1, 200, make_page(1, valid_item)),
        (2, DAY_2, "departments", 1, 503, "[]"),
        (3, DAY_3, "products", 1, 200, make_page(2, valid_item)),
        (3, DAY_3, "products", 2, 200, make_page(None, valid_item)),
        (3, DAY_3, "products", 3, 200, make_page(2, coercible_item)),
        (3, DAY_3, "aisles", 0, 200, "[]"),
        (
            3,
            DAY_3,
            "departments",
            1,
            200,
            '[{"department_id": 0, "department": "Dairy"}] and more',
        ),
    ]
    return [(response_id, *response) for response_id, response in enumerate(responses)]


def _make_edge_case_clicks(
    rng: random.Random, user_ids: list, product_ids: list
) -> list[tuple]:
    event_types = ["view"] * 5 + [
        "add_to_cart",
        "add_to_cart",
        "purchase",
        "purchase",
        "search",
        "remove_from_cart",
        "VIEW",
    ]
    events = [
        make_click(
            record_id,
            rng.choice([0, 0, 0, 1, 9]) * 1440 + rng.randrange(24) * 15,
            event_id=f"e{rng.randrange(400)}",
            user_id=rng.choice(user_ids),
            session_id=rng.choice("ssS"),
            event_type=rng.choice(event_types),
            product_id=rng.choice(product_ids),
        )
        for record_id in range(500)
    ]
    timestamps = [
        "2026-02-30T00:00:00Z",
        "2026-01-01T00:00:00",
        "2026-01-01 00:00:00Z",
        "2026-01-01T00:30:00.25+05:30",
        5,
    ]
    field_overrides = [
        *[
            {"user_id": value}
            for value in ("7", " 7", 7.0, 7.5, True, [7], MAX_BIGINT + 1)
        ],
        *[{"product_id": value} for value in ("11", "", "sku", {})],
        *[{"event_ts": value} for value in timestamps],
        *[
            {"event_id": 5},
            {"event_id": "", "session_id": ""},
            {"session_id": {"a": 1}},
            {"extra": "z" * 9000},
        ],
    ]
    valid_json = make_click(0)[3]
    payloads = [
        None,
        "",
        "ping",
        "[1,2]",
        '"text"',
        "null",
        "{}",
        valid_json[:-3],
        valid_json + "x",
        valid_json + "]",
        valid_json.upper(),
    ]
    events += [
        make_click(1000 + i, **fields) for i, fields in enumerate(field_overrides)
    ]
    events += [
        make_raw_click(2000 + i, payload)
        for i, payload in enumerate([*payloads, f"{valid_json},{valid_json}"])
    ]
    return events + events[::7]
