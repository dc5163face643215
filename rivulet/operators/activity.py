"""Reports over the API request log (typed by ``sources.documents.parse_api_log``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.time import utc_day
from rivulet.operators.filters import keep_rows


def _instant(cutoff: dt.datetime | str) -> Column:
    return F.lit(cutoff).cast("timestamp")


def match_documents(parsed: DataFrame, cutoff: dt.datetime | str, presence: str = "field") -> DataFrame:
    """Documents with a user and a parseable ``createTime`` strictly after ``cutoff``.

    ``presence='field'`` keeps a ``createBy`` that is present even when explicitly null (the
    raw-document rule); ``presence='value'`` requires a non-null user (the typed-table rule).
    """
    has_user = F.col("has_create_by") if presence == "field" else F.col("create_by").isNotNull()
    return keep_rows(parsed, has_user & (F.col("create_time") > _instant(cutoff)))



def daily_last_activity(matched: DataFrame) -> DataFrame:
    """Per (user, UTC day): address, agent and tenant of the latest request by
    ``(create_time, doc_id)``, and the latest request time; sorted by that time."""
    latest = F.struct("create_time", "doc_id")
    report = matched.groupBy("create_by", utc_day(F.col("create_time")).alias("day")).agg(
        F.max_by(F.struct("remote_ip", "user_agent", "tenant_id"), latest).alias("last"),
        F.max("create_time").alias("create_time"),
    )
    return report.select(
        "create_by", "day", F.col("last.remote_ip").alias("remote_ip"), F.col("last.user_agent").alias("user_agent"),
        F.col("last.tenant_id").alias("tenant_id"), "create_time",
    ).orderBy("create_time", "create_by", "day")


def distinct_users(parsed: DataFrame) -> DataFrame:
    """Every distinct user; missing and null users form one null row."""
    return parsed.select("create_by").distinct()


def top_recent_users(parsed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with the most recent request, ranked from 1 (ties by user name)."""
    last = keep_rows(parsed, F.col("create_by").isNotNull() & F.col("create_time").isNotNull()).groupBy(
        "create_by").agg(F.max("create_time").alias("last_time"))
    top = last.orderBy(F.col("last_time").desc(), F.col("create_by").asc()).limit(n)
    ordered = top.agg(F.sort_array(F.collect_list(F.struct(
        (-F.unix_micros("last_time")).alias("neg"), "create_by", "last_time"))).alias("top"))
    return ordered.select(F.posexplode("top").alias("pos", "e")).select(
        (F.col("pos") + 1).cast("int").alias("rank"), F.col("e.create_by").alias("create_by"),
        F.col("e.last_time").alias("last_time"))


def approx_daily_active_users(parsed: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per UTC day, a HyperLogLog++ estimate of the distinct users with requests."""
    active = keep_rows(parsed, F.col("create_by").isNotNull() & F.col("create_time").isNotNull())
    return active.groupBy(utc_day(F.col("create_time")).alias("day")).agg(
        F.approx_count_distinct("create_by", rsd=relative_error).cast("long").alias("active_users"))
