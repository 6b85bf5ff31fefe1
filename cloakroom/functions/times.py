"""Run timestamp and calendar month helpers. All timestamps are naive, so no time zone conversion is applied."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def month_start(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")


def format_run_date(run_ts: datetime) -> str:
    return f"{run_ts:%Y%m%d}"


def format_run_timestamp(run_ts: datetime) -> str:
    return f"{run_ts:%Y%m%d%H%M%S}"
