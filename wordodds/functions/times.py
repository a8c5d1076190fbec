"""Represent times as integer microseconds, which are time zone independent and support Parquet predicate pushdown."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr


def epoch_micros(col_name: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to microseconds since the Unix epoch."""
    return expr(
        f"({col_name} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL '0.000001' SECOND"
    )


def epoch_day(col_name: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to days since the Unix epoch. Nulls map to day 0."""
    return expr(f"nvl(unix_date(date({col_name})), 0)")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)
