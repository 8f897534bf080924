"""Column expressions shared by batch and streaming jobs.

Every function here returns a built-in Spark ``Column`` expression, so it runs
inside whole-stage code generation with no Python in the data path.
"""

from txnlake.functions.geo import haversine_km
from txnlake.functions.names import full_name, sanitize_name
from txnlake.functions.time import (
    calendar_parts,
    customer_age,
    date_key,
    parse_iso_date,
    parse_utc_time,
    transaction_date,
    transaction_hour,
    weekday_name,
)

__all__ = [
    "calendar_parts", "customer_age", "date_key", "full_name", "haversine_km",
    "parse_iso_date", "parse_utc_time", "sanitize_name", "transaction_date",
    "transaction_hour", "weekday_name",
]
