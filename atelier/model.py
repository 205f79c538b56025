"""Table specifications of the marketplace warehouse.

One ``StructType`` per table, the key of each entity and the order-status
literals the report recognises.  Everything else in the package takes these
as parameters, so another marketplace is a different set of specs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)

# Order statuses the monthly report counts, compared exactly (case and blanks matter).
ORDER_STATUSES = ("created", "in_progress", "delivery", "done", "not_done")
DONE = "done"

# Platform fee: the platform keeps 10% of each sale, the craftsman 90%.
PLATFORM_RATE = "0.1"
CRAFTSMAN_RATE = "0.9"

DAYS_PER_YEAR = 365.25


def _schema(spec: str) -> T.StructType:
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "money": MONEY,
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}

CRAFTSMAN_COLUMNS = ["craftsman_id", "craftsman_name", "craftsman_address", "craftsman_birthday", "craftsman_email"]
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email"]
PRODUCT_COLUMNS = ["product_id", "product_name", "product_description", "product_type", "product_price"]
ORDER_COLUMNS = [
    "order_id", "product_id", "craftsman_id", "customer_id",
    "order_created_date", "order_completion_date", "order_status",
]

CRAFTSMAN = _schema(
    "craftsman_id bigint, craftsman_name string, craftsman_address string, "
    "craftsman_birthday date, craftsman_email string"
)
CUSTOMER = _schema(
    "customer_id bigint, customer_name string, customer_address string, "
    "customer_birthday date, customer_email string"
)
PRODUCT = _schema(
    "product_id bigint, product_name string, product_description string, "
    "product_type string, product_price money"
)
ORDER = _schema(
    "order_id bigint, product_id bigint, craftsman_id bigint, customer_id bigint, "
    "order_created_date date, order_completion_date date, order_status string"
)
LOAD_DTTM = T.StructField("load_dttm", T.TimestampType(), True)


def with_load_time(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [LOAD_DTTM])


# Staging tables, one per site table, typed like the site extracts.
SOURCE_SCHEMAS = {
    "craft_market_craftsmans": CRAFTSMAN,
    "craft_market_customers": CUSTOMER,
    "craft_market_masters_products": T.StructType(list(CRAFTSMAN.fields) + list(PRODUCT.fields)),
    "craft_market_orders_customers": T.StructType(list(ORDER.fields) + list(CUSTOMER.fields[1:])),
}
# Site 1 sends one table with everything about an order line.
_ORDER_ITSELF = ["order_id", "order_created_date", "order_completion_date", "order_status"]
WIDE_TABLE = "craft_market_wide"
SITE_SCHEMAS = {
    **SOURCE_SCHEMAS,
    WIDE_TABLE: T.StructType([*[ORDER[c] for c in _ORDER_ITSELF], *CRAFTSMAN.fields, *PRODUCT.fields, *CUSTOMER.fields]),
}

MART_SCHEMA = _schema(
    "craftsman_id bigint, craftsman_name string, craftsman_address string, craftsman_birthday date, "
    "craftsman_email string, craftsman_money double, platform_money double, count_order bigint, "
    "avg_price_order double, avg_age_customer double, median_time_order_completed double, "
    "top_product_category string, count_order_created bigint, count_order_in_progress bigint, "
    "count_order_delivery bigint, count_order_done bigint, count_order_not_done bigint, report_period string"
)
MART_COLUMNS = MART_SCHEMA.fieldNames()
LOAD_LOG_SCHEMA = _schema("id bigint, load_dttm timestamp")


@dataclass(frozen=True)
class EntitySpec:
    """How one warehouse table is fed: its key, its columns and its site table."""

    table: str
    key: str
    columns: tuple[str, ...]
    source: str

    @property
    def attributes(self) -> list[str]:
        return [c for c in self.columns if c != self.key]


CRAFTSMEN = EntitySpec("d_craftsmans", "craftsman_id", tuple(CRAFTSMAN_COLUMNS), "craft_market_craftsmans")
CUSTOMERS = EntitySpec("d_customers", "customer_id", tuple(CUSTOMER_COLUMNS), "craft_market_customers")
PRODUCTS = EntitySpec("d_products", "product_id", tuple(PRODUCT_COLUMNS), "craft_market_masters_products")
ORDERS = EntitySpec("f_orders", "order_id", tuple(ORDER_COLUMNS), "craft_market_orders_customers")

MART_TABLE = "craftsman_report_datamart"
LOAD_LOG_TABLE = "load_dates_craftsman_report_datamart"

WAREHOUSE_SCHEMAS = {
    CRAFTSMEN.table: with_load_time(CRAFTSMAN),
    CUSTOMERS.table: with_load_time(CUSTOMER),
    PRODUCTS.table: with_load_time(PRODUCT),
    ORDERS.table: with_load_time(ORDER),
    LOAD_LOG_TABLE: LOAD_LOG_SCHEMA,
}
