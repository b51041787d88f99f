"""Schemas of the shop's tables and request logs, and the allowed values of their enum columns."""

MONEY_TYPE = "decimal(20,6)"
# Any 64-bit quantity can be ordered, so an order total needs higher precision than a unit price.
TOTAL_TYPE = "decimal(38,6)"
# Sums of quantities can also overflow 64 bits.
UNITS_TYPE = "decimal(38,0)"

CREATED, PENDING, COMPLETE = STATUSES = ("CREATED", "PENDING", "COMPLETE")
OPEN_STATUSES = (CREATED, PENDING)
ROLES = ("owner", "customer", "courier")

PAY, PICK_UP, DELIVER = COMMAND_KINDS = ("pay", "pick_up", "deliver")
SIGN_UP_KINDS = ("register_customer", "register_courier")
LOGIN, DELETE = "login", "delete"
ACCOUNT_KINDS = (*SIGN_UP_KINDS, LOGIN, DELETE)

SNAPSHOT_TABLES = {
    "categories": {"id": "bigint", "name": "string"},
    "products": {"id": "bigint", "name": "string", "price": MONEY_TYPE},
    "product_categories": {
        "id": "bigint",
        "product_id": "bigint",
        "category_id": "bigint",
    },
    "shop_orders": {
        "id": "bigint",
        "price": TOTAL_TYPE,
        "status": "string",
        "created_at": "timestamp_ntz",
        "email": "string",
        "contract": "string",
    },
    "order_lines": {
        "id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "bigint",
    },
    "escrows": {
        "contract": "string",
        "owner_address": "string",
        "customer_address": "string",
        "courier_address": "string",
        "paid": "boolean",
        "ended": "boolean",
        "amount": "bigint",
    },
    "accounts": {
        "email": "string",
        "credential": "string",
        "forename": "string",
        "surname": "string",
        "role_name": "string",
    },
}

# ts is the event time (request served by the shop); logged_at is the ingestion time (first seen by the log collector).
_LOG_TIMESTAMP_COLUMNS = {"ts": "timestamp_ntz", "logged_at": "timestamp_ntz"}

REQUEST_TABLES = {
    "catalog_uploads": {
        "upload_id": "bigint",
        "ts": "timestamp_ntz",
        "content": "string",
    },
    "order_requests": {
        "request_id": "bigint",
        **_LOG_TIMESTAMP_COLUMNS,
        "email": "string",
        "body": "string",
    },
    "order_commands": {
        "command_id": "bigint",
        **_LOG_TIMESTAMP_COLUMNS,
        "kind": "string",
        "email": "string",
        "body": "string",
        "signer": "string",
    },
    "account_requests": {
        "request_id": "bigint",
        **_LOG_TIMESTAMP_COLUMNS,
        "kind": "string",
        "email": "string",
        "credential": "string",
        "forename": "string",
        "surname": "string",
    },
    "access_log": {
        "access_id": "bigint",
        **_LOG_TIMESTAMP_COLUMNS,
        "route": "string",
        "required_role": "string",
        "email": "string",
        "token_role": "string",
        "issued_at": "timestamp_ntz",
        "name_term": "string",
        "category_term": "string",
    },
}

TABLES = {**SNAPSHOT_TABLES, **REQUEST_TABLES}
LOGS = ("order_requests", "order_commands", "account_requests", "access_log")


class SchemaError(ValueError):
    """Raised when an input does not match its table's declared schema."""


class MissingTableError(KeyError):
    """Raised when a requested table is not found in a folder."""


def get_ddl(table: str) -> str:
    """Return a table's schema as a DDL string for Spark readers."""
    return ", ".join(f"{column} {dtype}" for column, dtype in TABLES[table].items())


def get_key_column(table: str) -> str:
    """Return a table's key column. In a log, rows with the same key are duplicates."""
    return next(iter(TABLES[table]))
