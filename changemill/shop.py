"""Specs for the web shop's four source tables: schemas, data quality rules and tracked attributes."""

from changemill.spec import TableSpec

# Valid order statuses in lifecycle order. The first three are open (non-terminal).
ORDER_STATUSES = ("placed", "paid", "shipped", "delivered", "cancelled", "refunded")
OPEN_STATUSES = ORDER_STATUSES[:3]

# A valid email address must match this pattern in full.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"

# Metadata that the shop's CDC connector writes to the envelope's `source` block.
SOURCE_METADATA = {
    "version": "2.5.0.Final",
    "connector": "postgresql",
    "name": "shop",
    "db": "shop",
    "schema": "public",
}

CUSTOMERS = TableSpec(
    name="customers",
    fields={
        "id": "bigint",
        "name": "string",
        "email": "string",
        "city": "string",
        "tier": "string",
        "created_at": "string",
        "updated_at": "string",
    },
    rules={
        "id_not_null": "id IS NOT NULL",
        "email_format": rf"email RLIKE r'\A{EMAIL_PATTERN}\z'",
    },
    tracked=("name", "email", "city", "tier"),
)

PRODUCTS = TableSpec(
    name="products",
    fields={
        "id": "bigint",
        "name": "string",
        "category": "string",
        "price": "double",
        "created_at": "string",
    },
    rules={
        "id_not_null": "id IS NOT NULL",
        "price_positive": "price > 0",
    },
)

ORDERS = TableSpec(
    name="orders",
    fields={
        "id": "bigint",
        "customer_id": "bigint",
        "status": "string",
        "total_amount": "double",
        "created_at": "string",
        "updated_at": "string",
    },
    rules={
        "id_not_null": "id IS NOT NULL",
        "customer_fk_present": "customer_id IS NOT NULL",
        "amount_non_negative": "total_amount >= 0",
        "status_known": f"status IN {ORDER_STATUSES}",
    },
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    fields={
        "id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": "double",
    },
    rules={
        "id_not_null": "id IS NOT NULL",
        "quantity_positive": "quantity > 0",
        "unit_price_positive": "unit_price > 0",
    },
)

SHOP_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
