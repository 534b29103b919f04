"""Readers for the ad exports and the clickstream event export.

Tables live under one root folder as ``<root>/<name>.parquet`` (a file or a
folder of files). Event data may also be laid out as daily shards
partitioned by ``table_suffix``; the shard filters below then prune whole
folders, and on a single file they still reach the Parquet reader as
pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.sources.schemas import SCHEMAS, WEB_EVENTS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class AdTables:
    """The four ad tables: social facts and dimensions, search facts."""

    social: DataFrame
    adsets: DataFrame
    campaigns: DataFrame
    search: DataFrame


def read_ad_tables(spark: SparkSession, root: str) -> AdTables:
    return AdTables(
        social=read_table(spark, root, "social_ads_daily"),
        adsets=read_table(spark, root, "social_adsets"),
        campaigns=read_table(spark, root, "social_campaigns"),
        search=read_table(spark, root, "search_ads_daily"),
    )


def read_web_events(spark: SparkSession, root: str) -> DataFrame:
    """All shards of the event export as one table."""
    return read_events_at(spark, table_path(root, "web_events"))


def read_web_purchases(spark: SparkSession, root: str) -> DataFrame:
    """The store's order export; one order can be sent several times."""
    return read_table(spark, root, "web_purchases")


def read_events_at(spark: SparkSession, path: str) -> DataFrame:
    """Events stored at ``path``: one file, or shard folders ``table_suffix=...``."""
    return spark.read.schema(WEB_EVENTS).parquet(path)


def shard_prefix(events: DataFrame, prefix: str) -> DataFrame:
    """Shards whose ``yyyyMMdd`` suffix starts with ``prefix`` (wildcard tables)."""
    return events.where(F.col("table_suffix").startswith(prefix))


def shard_range(events: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Shards whose suffix lies between ``start`` and ``end`` inclusive (string order).

    A bound given as None leaves that side open; with neither bound every
    shard is read.
    """
    if start is None and end is None:
        return events
    if start is None:
        return events.where(F.col("table_suffix") <= F.lit(end))
    if end is None:
        return events.where(F.col("table_suffix") >= F.lit(start))
    return events.where(shard_range_predicate(start, end))


def shard_range_predicate(start: str, end: str) -> Column:
    return F.col("table_suffix").between(F.lit(start), F.lit(end))
