"""Definitions of the six source tables, shared by all readers, loaders, cleaning steps and data quality checks."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

RUN_DATE = "run_date"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """The schema, constraints and storage layout of a source table.

    Attributes:
        name: the table name in the source database and in every lake zone.
        export_name: the name used in raw exports and data quality reports.
        file_name: the source CSV file name.
        columns: column names and types, in order.
        key: the primary key columns.
        nullable: the columns that are nullable in the source schema.
        max_length: the maximum string length per column in the source schema, in code points.
        foreign_keys: the table referenced by each foreign key column.
        mandatory: the columns that must be populated for a row to be valid in silver.
        ranges: inclusive bounds enforced in silver; ``None`` means no upper bound.
        silver_partitions: the partition columns in silver.
    """

    name: str
    export_name: str
    file_name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    nullable: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: Mapping[str, "Table"] = field(default_factory=dict)
    mandatory: tuple[str, ...] = ()
    ranges: Mapping[str, tuple[int, int | None]] = field(default_factory=dict)
    silver_partitions: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        """The columns declared NOT NULL in the source schema."""
        return [name for name in self.columns if name not in self.nullable]

    @property
    def bronze_columns(self) -> dict[str, str]:
        """The bronze snapshot schema: the source columns plus the run date."""
        return {**self.columns, RUN_DATE: "date"}

    @property
    def text_column(self) -> str:
        """The first string column, which holds the name or label in a catalog table."""
        return next(name for name, dtype in self.columns.items() if dtype == "string")


def merge_table_columns(tables: Iterable[Table]) -> dict[str, str]:
    """Merge the schemas of several tables, assuming columns with the same name have the same type."""
    return {name: dtype for table in tables for name, dtype in table.columns.items()}


ORDERS = Table(
    name="orders",
    export_name="basket_orders",
    file_name="orders.csv",
    columns={
        "order_id": "bigint",
        "user_id": "bigint",
        "eval_set": "string",
        "order_number": "int",
        "order_dow": "smallint",
        "order_hour_of_day": "smallint",
        "days_since_prior_order": "double",
    },
    key=("order_id",),
    nullable=("days_since_prior_order",),
    max_length={"eval_set": 10},
    mandatory=("order_id", "user_id"),
    ranges={"order_dow": (0, 6), "order_hour_of_day": (0, 23)},
    silver_partitions=("eval_set",),
)


def _define_order_lines_table(line_set: str) -> Table:
    return Table(
        name=f"order_products_{line_set}",
        export_name=f"order_products_{line_set}",
        file_name=f"order_products__{line_set}.csv",
        columns={
            "order_id": "bigint",
            "product_id": "bigint",
            "add_to_cart_order": "smallint",
            "reordered": "smallint",
        },
        key=("order_id", "product_id"),
        mandatory=("order_id", "product_id"),
        ranges={"add_to_cart_order": (1, None), "reordered": (0, 1)},
    )


PRIOR_LINES = _define_order_lines_table("prior")
TRAIN_LINES = _define_order_lines_table("train")

AISLES = Table(
    name="aisles",
    export_name="aisles",
    file_name="aisles.csv",
    columns={"aisle_id": "bigint", "aisle": "string"},
    key=("aisle_id",),
    max_length={"aisle": 200},
)

DEPARTMENTS = Table(
    name="departments",
    export_name="departments",
    file_name="departments.csv",
    columns={"department_id": "bigint", "department": "string"},
    key=("department_id",),
    max_length={"department": 100},
)

PRODUCTS = Table(
    name="products",
    export_name="products",
    file_name="products.csv",
    columns={
        "product_id": "bigint",
        "product_name": "string",
        "aisle_id": "bigint",
        "department_id": "bigint",
    },
    key=("product_id",),
    nullable=("aisle_id", "department_id"),
    max_length={"product_name": 500},
    foreign_keys={"aisle_id": AISLES, "department_id": DEPARTMENTS},
    mandatory=("product_id", "product_name"),
    silver_partitions=("department_id",),
)

LINE_SETS = {"prior": PRIOR_LINES, "train": TRAIN_LINES}
ORDER_TABLES = (ORDERS, PRIOR_LINES, TRAIN_LINES)
DIMENSIONS = (AISLES, DEPARTMENTS)
CATALOG_TABLES = (PRODUCTS, *DIMENSIONS)
SILVER_TABLES = (*ORDER_TABLES, PRODUCTS)
ALL_TABLES = (*ORDER_TABLES, *CATALOG_TABLES)

# Schemas for the four inputs that are not source database tables.
CSV_LINES_SCHEMA = "drop_id bigint, file_name string, line_no bigint, content string"
RESPONSES_SCHEMA = "response_id bigint, extract_id bigint, run_date date, endpoint string, page int, status int, body string"
REQUESTS_SCHEMA = (
    "request_id bigint, route string, product_id bigint, department_id bigint, aisle_id bigint, "
    "page int, page_size int, k int"
)
CLICK_RECORDS_SCHEMA = (
    "record_id bigint, routing_key string, arrived_at timestamp, payload string"
)
CLICKSTREAM = "clickstream"
