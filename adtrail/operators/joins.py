"""Joins of facts to their dimensions. Spark picks the algorithm from the sizes it measures."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_dimensions(fact: DataFrame, adsets: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Inner star join of social facts to their ad-set and campaign names.

    NULL or unknown ids drop the fact; an id present k times in a dimension
    multiplies its facts k times.
    """
    adsets = adsets.select("adset_id", "adset_name")
    campaigns = campaigns.select("campaign_id", "campaign_name")
    return fact.join(adsets, "adset_id", "inner").join(campaigns, "campaign_id", "inner")
