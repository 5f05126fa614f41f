"""Calendar helpers that give the same answer whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _session_zone() -> str:
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"


def _as_utc_wall_clock(ts: Column) -> Column:
    zone = _session_zone()
    return ts if zone in ("UTC", "Etc/UTC", "Z", "+00:00") else F.to_utc_timestamp(ts, zone)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(_as_utc_wall_clock(ts))


def utc_hour_start(ts: Column) -> Column:
    """The instant at the start of the UTC hour holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_timestamp(ts) / 3600) * 3600)
