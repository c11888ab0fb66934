"""Schemas of the stored tables and of the public bar layer.

Every reader passes an explicit schema: codes keep their leading zeros and a
file whose column types drift fails loudly instead of being re-inferred.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(spec: str) -> StructType:
    kinds = {
        "string": StringType(),
        "int": IntegerType(),
        "long": LongType(),
        "double": DoubleType(),
        "ts": TimestampNTZType(),
        "bool": BooleanType(),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.strip().split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


# Raw layer: one row per exported bar, keyed by part file and row position.
RAW_BARS = _struct(
    "part_file string, row_pos long, ts_code string, asset string, name string, "
    "page_offset long, trade_time ts, open double, close double, high double, low double, "
    "vol long, amount long, trade_date string"
)

# Public layer: one row per published bar.
PUBLIC_BARS = _struct(
    "symbol string, exchange string, timestamp ts, open double, high double, low double, "
    "close double, volume long, turnover double"
)
PUBLIC_COLUMNS = [f.name for f in PUBLIC_BARS.fields]
PRICE_COLUMNS = ["open", "high", "low", "close"]

RESPONSES = _struct(
    "response_id long, request_id string, code string, requested_start string, "
    "requested_end string, received_at ts, body string"
)
PERIOD_RESPONSES = _struct(
    "response_id long, request_id string, code string, period string, requested_start string, "
    "requested_end string, received_at ts, body string"
)
COMMANDS = _struct("file_name string, arrived_at ts, body string")
STOCK_BASIC = _struct(
    "row_no long, ts_code string, code string, symbol string, exchange string, name string, "
    "list_status string, list_date string, delist_date string"
)
FUND_BASIC = _struct(
    "row_no long, ts_code string, name string, fund_type string, list_date string, "
    "delist_date string"
)
ACTIVE_ETFS = _struct("row_no long, ts_code string, name string")
CALENDAR_DOCS = _struct("doc_id long, file_name string, body string")
EXCHANGE_CALENDARS = _struct("doc_id long, exchange string, file_name string, body string")
SECTOR_MEMBERSHIP = _struct("sector string, ts_code string")
PART_RECEIPTS = _struct(
    "raw_file string, status string, ts_code string, asset string, requested_start string, "
    "requested_end string, rows long, first_trade_time string, last_trade_time string, "
    "volume_multiplier long, completed_at ts"
)
RUN_MANIFEST = _struct(
    "run_id string, ts_code string, asset string, name string, status string, "
    "resume_action string, requested_start string, requested_end string, rows long, "
    "raw_file string, error string, completed_at ts"
)

TABLES = {
    "raw_bars": RAW_BARS,
    "minute_bars": PUBLIC_BARS,
    "responses": RESPONSES,
    "period_responses": PERIOD_RESPONSES,
    "commands": COMMANDS,
    "stock_basic": STOCK_BASIC,
    "fund_basic": FUND_BASIC,
    "active_etfs": ACTIVE_ETFS,
    "calendar_docs": CALENDAR_DOCS,
    "exchange_calendars": EXCHANGE_CALENDARS,
    "sector_membership": SECTOR_MEMBERSHIP,
    "part_receipts": PART_RECEIPTS,
    "run_manifest": RUN_MANIFEST,
}

# The snapshot format version recorded with written data and summaries.
SCHEMA_VERSION = 1
