"""Column lists and schemas of the raw extracts and the typed tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw extracts: every column is text, exactly as delivered.
RAW_ENTITY_COLUMNS = [
    "publicationdatetime", "lastupdatedate", "ns1_lei", "ns1_legalname", "ns1_othername",
    "ns1_addresslineone", "ns1_addresslinetwo", "ns1_addresslinethree", "ns1_addresslinefour",
    "ns1_city", "ns1_state", "ns1_country", "ns1_postcode", "ns1_entitystatus", "ns1_relatedlei",
]

RAW_BLOCK_COLUMNS = [
    "tradedatetime", "block_trade_id", "block_lei", "legal_name", "trade_type", "tier",
    "underlying_asset", "asset_class", "base_product", "sub_product", "upi", "buy_or_sell",
    "amount", "price", "value", "execution_type", "trader_name", "salesperson_name",
    "settlement_depository", "currency", "trading_desk",
]

RAW_ALLOCATION_COLUMNS = [
    "block_trade_id", "amount", "price", "allocation_id", "trade_type", "settlement_depository",
    "block_lei", "allocation_lei",
]


def all_text(columns: list[str]) -> T.StructType:
    """An all-string schema, so no reader ever infers a type."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


S, I, D, TS, B = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType(), T.BooleanType()


def _schema(pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


# Typed entity master, in export order ("tradingystem" is the established column spelling).
ENTITY_SCHEMA = _schema([
    ("gmei_publicationdatetime", TS), ("gmei_lastupdatedate", TS),
    ("bank_entered_datetime", TS), ("bank_last_update_datetime", TS),
    ("lei", S), ("legalname", S), ("othername", S),
    ("addresslineone", S), ("addresslinetwo", S), ("addresslinethree", S), ("addresslinefour", S),
    ("city", S), ("state", S), ("country", S), ("postcode", S), ("entitystatus", S),
    ("parent_lei", S), ("backofficesystemid", S), ("tradingystemoneid", S),
    ("tradingystemtwoid", S), ("tradingystemthreeid", S), ("tradingystemfourid", S), ("uid", S),
])

# Typed blocks and served/future blocks, in export order.
BLOCK_SCHEMA = _schema([
    ("tradedatetime", TS), ("block_trade_id", S), ("block_lei", S), ("legal_name", S),
    ("trade_type", S), ("tier", S), ("underlying_asset", S), ("asset_class", S),
    ("base_product", S), ("sub_product", S), ("upi", S), ("buy_or_sell", S),
    ("amount", I), ("price", D), ("value", D), ("execution_type", S), ("trader_name", S),
    ("salesperson_name", S), ("settlement_depository", S), ("currency", S),
    ("trading_desk", S), ("transaction_location", S), ("gmei_entered", TS),
])

# Served/future allocations, in export order.
FUTURE_ALLOCATION_SCHEMA = _schema([
    ("allocation_tradedatetime", TS), ("block_trade_id", S), ("amount", D), ("price", D),
    ("allocation_id", S), ("trade_type", S), ("settlement_depository", S), ("block_lei", S),
    ("allocation_lei", S), ("settlement_date", TS), ("settlement_confirm_number", I),
    ("settlement_confirm_date", TS), ("gmei_entered", TS),
])

# Base allocations carry one more column: whether the account LEI was imputed.
ALLOCATION_SCHEMA = T.StructType(FUTURE_ALLOCATION_SCHEMA.fields + [T.StructField("manual_lei", B, False)])

ENTITY_COLUMNS = ENTITY_SCHEMA.fieldNames()
BLOCK_COLUMNS = BLOCK_SCHEMA.fieldNames()
FUTURE_ALLOCATION_COLUMNS = FUTURE_ALLOCATION_SCHEMA.fieldNames()
ALLOCATION_COLUMNS = ALLOCATION_SCHEMA.fieldNames()

RISK_FACTOR_COLUMNS = ["allocation_id", "value_risk", "ctpty_risk", "product_risk", "due_date_risk"]
DK_RISK_COLUMNS = RISK_FACTOR_COLUMNS + ["dk_risk"]
RISK_REPORT_COLUMNS = DK_RISK_COLUMNS + ["avg_dk_risk", "stddev_risk", "min_max_dk_risk"]
