"""Column names and keys of the payment tables."""

LABEL = "is_laundering"

# CSV header of a payment file.
PAYMENT_HEADER = (
    "Timestamp,From Bank,Account,To Bank,Account,Amount Received,Receiving Currency,"
    "Amount Paid,Payment Currency,Payment Format,Is Laundering"
)

# Bronze names and types for the CSV fields, mapped by position because "Account" appears twice in the header.
# IDs and bank codes are strings because leading zeros are significant.
BRONZE_SCHEMA = {
    "tx_time": "string",
    "from_bank": "string",
    "from_id": "string",
    "to_bank": "string",
    "to_id": "string",
    "amount_received": "double",
    "receiving_currency": "string",
    "amount_paid": "double",
    "payment_currency": "string",
    "payment_format": "string",
    LABEL: "bigint",
}
BRONZE_COLUMNS = tuple(BRONZE_SCHEMA)

# In silver, the two account columns use the header name suffixed with the column index.
SILVER_ACCOUNT_NAMES = {"from_id": "account2", "to_id": "account4"}
SILVER_FIELDS = tuple(SILVER_ACCOUNT_NAMES.get(name, name) for name in BRONZE_COLUMNS)
SILVER_SCHEMA = (
    "tx_time timestamp, from_bank string, account2 string, to_bank string, account4 string, "
    "amount_received double, receiving_currency string, amount_paid double, payment_currency string, "
    "payment_format string, is_laundering bigint, ingested_at timestamp"
)

# Composite natural key of a payment in the silver and fact tables, respectively.
SILVER_KEY = ("account2", "account4", "amount_received", "tx_time")
PAYMENT_KEY = ("customer_id", "counterparty_id", "amount", "event_time")

CATEGORY_COLUMNS = ("payment_format", "payment_currency", "receiving_currency")
FACT_BUSINESS_COLUMNS = (*PAYMENT_KEY, "feature_date", LABEL, *CATEGORY_COLUMNS)
FACT_COLUMNS = ("transaction_key", *FACT_BUSINESS_COLUMNS, "ingested_at")

PAIR_KEY = ("customer_id", "counterparty_id")
FEATURE_KEY = ("customer_id", "feature_date")
FEATURE_METADATA = ("feature_version", "source_model", "feature_created_at")

# Manifest status of a successful load; must match exactly.
LOAD_SUCCEEDED = "SUCCESS"
