"""Schemas and allowed column values for the online shop's tables, files and feeds."""

from __future__ import annotations

from martsmith.sources.spec import LOAD_TIME, TableSpec

ID = "bigint"
TEXT = "string"
TIME = "timestamp_ntz"
PRICE = "decimal(10,2)"
PERCENT = "decimal(5,2)"

# The allowed values of each enumerated column.
SEGMENTS = ("consumer", "small_business", "enterprise")
ORDER_STATUSES = ("pending", "shipped", "delivered", "cancelled", "returned")
CHANNELS = ("web", "mobile", "store", "phone")
PAYMENT_METHODS = ("credit_card", "paypal", "gift_card", "bank_transfer")
SALES_REGIONS = ("EMEA", "AMER", "APAC", "LATAM")

CUSTOMER_ATTRIBUTES = ("first_name", "last_name", "email", "city", "country", "segment")

CUSTOMERS = TableSpec(
    "customers",
    {
        "customer_id": ID,
        **dict.fromkeys(CUSTOMER_ATTRIBUTES, TEXT),
        "created_at": TIME,
        "updated_at": TIME,
    },
    optional=("city", "country"),
    defaults={"segment": "consumer", "created_at": LOAD_TIME, "updated_at": LOAD_TIME},
)

PRODUCTS = TableSpec(
    "products",
    {
        "product_id": ID,
        "sku": TEXT,
        "product_name": TEXT,
        "category": TEXT,
        "subcategory": TEXT,
        "unit_cost": PRICE,
        "unit_price": PRICE,
        "is_active": "boolean",
        "created_at": TIME,
        "updated_at": TIME,
    },
    optional=("subcategory",),
    defaults={"is_active": True, "created_at": LOAD_TIME, "updated_at": LOAD_TIME},
)

EMPLOYEES = TableSpec(
    "employees",
    {
        "employee_id": ID,
        "first_name": TEXT,
        "last_name": TEXT,
        "role": TEXT,
        "region": TEXT,
    },
)

ORDER_HEADERS = TableSpec(
    "order_headers",
    {
        "order_id": ID,
        "customer_id": ID,
        "employee_id": ID,
        "order_status": TEXT,
        "order_date": "date",
        "ship_date": "date",
        "channel": TEXT,
        "created_at": TIME,
        "updated_at": TIME,
    },
    optional=("employee_id", "ship_date"),
    defaults={"channel": "web", "created_at": LOAD_TIME, "updated_at": LOAD_TIME},
)

ORDER_ITEMS = TableSpec(
    "order_items",
    {
        "order_item_id": ID,
        "order_id": ID,
        "product_id": ID,
        "quantity": "int",
        "unit_price": PRICE,
        "discount_pct": PERCENT,
    },
    defaults={"discount_pct": 0},
)

PAYMENTS = TableSpec(
    "payments",
    {
        "payment_id": ID,
        "order_id": ID,
        "payment_method": TEXT,
        "amount": PRICE,
        "paid_at": TIME,
    },
)

CUSTOMER_ADDRESS_HISTORY = TableSpec(
    "customer_address_history",
    {
        "history_id": ID,
        "customer_id": ID,
        "city": TEXT,
        "country": TEXT,
        "segment": TEXT,
        "valid_from": TIME,
        "valid_to": TIME,
    },
    optional=("city", "country", "valid_to"),
    defaults={"valid_from": LOAD_TIME},
)

CUSTOMER_EXTRACTS = TableSpec(
    "customer_extracts",
    {**CUSTOMERS.columns, "extracted_at": TIME},
    optional=CUSTOMERS.optional,
)

REGION_COUNTRY_MAP = TableSpec("region_country_map", {"country": TEXT, "region": TEXT})

CUSTOMER_CHANGE_LOG = TableSpec(
    "customer_change_log",
    {
        "change_seq": "bigint",
        "op": TEXT,
        "customer_id": ID,
        **dict.fromkeys(CUSTOMER_ATTRIBUTES, TEXT),
        "changed_at": TIME,
        "received_at": TIME,
    },
    optional=CUSTOMER_ATTRIBUTES,
)

ORDER_FEED = TableSpec(
    "order_feed",
    {
        "event_id": ID,
        "order_item_id": ID,
        "order_id": ID,
        "customer_id": ID,
        "employee_id": ID,
        "product_id": ID,
        "order_status": TEXT,
        "channel": TEXT,
        "order_date": "date",
        "ship_date": "date",
        "quantity": "int",
        "unit_price": PRICE,
        "discount_pct": PERCENT,
        "updated_at": TIME,
        "received_at": TIME,
    },
    optional=ORDER_HEADERS.optional,
)

OFFER_SLOTS = ("offer_sku_1", "offer_sku_2", "offer_sku_3")
_PAGE_DETAIL_COLUMNS = ("login_email", "sku", "cart_skus", *OFFER_SLOTS, "referrer")

PAGE_VIEWS = TableSpec(
    "page_views",
    {
        "view_id": ID,
        "viewed_at": TIME,
        "received_at": TIME,
        **dict.fromkeys(_PAGE_DETAIL_COLUMNS, TEXT),
    },
    optional=_PAGE_DETAIL_COLUMNS,
)

DATABASE_TABLES = (
    CUSTOMERS,
    PRODUCTS,
    EMPLOYEES,
    ORDER_HEADERS,
    ORDER_ITEMS,
    PAYMENTS,
    CUSTOMER_ADDRESS_HISTORY,
)

# Maps each spec name to its table name in the source database.
DATABASE_NAMES = {
    **{spec.name: spec.name for spec in DATABASE_TABLES},
    "order_headers": "orders",
}

FILES_AND_FEEDS = (
    CUSTOMER_EXTRACTS,
    REGION_COUNTRY_MAP,
    CUSTOMER_CHANGE_LOG,
    ORDER_FEED,
    PAGE_VIEWS,
)
SOURCES = {spec.name: spec for spec in (*DATABASE_TABLES, *FILES_AND_FEEDS)}
