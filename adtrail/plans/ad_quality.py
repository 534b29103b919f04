"""Data-quality checks and URL tooling over the ad exports.

These jobs find what makes the spend reports disagree: unmatched or
repeated dimension ids, name variants that split one campaign into
several groups, NULL and negative measures, repeated export rows, and
dirty URL parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions.urls import url_decode, utm_campaign
from adtrail.plans.ad_facts import SEARCH, SOCIAL
from adtrail.plans.duckdb_sql import decode_sql, tag_sql
from adtrail.sources.schemas import AD_MEASURES
from adtrail.sources.tables import AdTables

ISSUE_CODES = (
    "null_measure", "negative_measure", "clicks_over_impressions", "reach_over_impressions",
    "no_campaign_tag", "unknown_campaign", "unknown_adset", "missing_name",
)
# Codes that flag a row without quarantining it.
SOFT_ISSUES = ("null_measure", "no_campaign_tag")


def _known_ids(dim: DataFrame, key: str, flag: str) -> DataFrame:
    return dim.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def ad_fact_validation(ads: AdTables) -> DataFrame:
    """Every fact row of both platforms with its sorted issue codes and a quarantine flag."""
    social = (ads.social
              .join(_known_ids(ads.campaigns, "campaign_id", "__campaign_ok"),
                    "campaign_id", "left")
              .join(_known_ids(ads.adsets, "adset_id", "__adset_ok"),
                    "adset_id", "left")
              .select(F.lit(SOCIAL).alias("media_source"), "ad_date", "campaign_id", "adset_id",
                      F.lit(None).cast("string").alias("campaign_name"),
                      F.lit(None).cast("string").alias("adset_name"),
                      "url_parameters", *AD_MEASURES,
                      F.col("__campaign_ok").isNull().alias("__unknown_campaign"),
                      F.col("__adset_ok").isNull().alias("__unknown_adset"),
                      F.lit(False).alias("__missing_name")))
    search = ads.search.select(
        F.lit(SEARCH).alias("media_source"), "ad_date",
        F.lit(None).cast("bigint").alias("campaign_id"),
        F.lit(None).cast("bigint").alias("adset_id"),
        "campaign_name", "adset_name", "url_parameters", *AD_MEASURES,
        F.lit(False).alias("__unknown_campaign"), F.lit(False).alias("__unknown_adset"),
        (F.col("campaign_name").isNull() | F.col("adset_name").isNull()).alias("__missing_name"))
    rows = social.unionByName(search)
    m = [F.col(c) for c in AD_MEASURES]

    def any_of(preds):
        out = preds[0]
        for p in preds[1:]:
            out = out | p
        return F.coalesce(out, F.lit(False))

    checks = {
        "null_measure": any_of([c.isNull() for c in m]),
        "negative_measure": any_of([F.coalesce(c < 0, F.lit(False)) for c in m]),
        "clicks_over_impressions": F.coalesce(F.col("clicks") > F.col("impressions"), F.lit(False)),
        "reach_over_impressions": F.coalesce(F.col("reach") > F.col("impressions"), F.lit(False)),
        "no_campaign_tag": utm_campaign("url_parameters").isNull(),
        "unknown_campaign": F.col("__unknown_campaign"),
        "unknown_adset": F.col("__unknown_adset"),
        "missing_name": F.col("__missing_name"),
    }
    codes = F.array(*[F.when(pred, F.lit(code)) for code, pred in checks.items()])
    issues = F.array_sort(F.filter(codes, lambda c: c.isNotNull()))
    soft = F.array(*[F.lit(c) for c in SOFT_ISSUES])
    quarantined = F.size(F.array_except(F.col("issues"), soft)) > 0
    return (rows.select("media_source", "ad_date", "campaign_id", "adset_id", "campaign_name",
                        "adset_name", "url_parameters", issues.alias("issues"))
            .withColumn("quarantined", quarantined))


def unmatched_ad_references(ads: AdTables) -> DataFrame:
    """Social facts whose campaign or ad-set id is NULL or unknown, with their spend."""
    def unmatched(key, dim, problem):
        known = dim.select(key).where(F.col(key).isNotNull()).distinct()
        # left_anti keeps NULL ids too: NULL never matches.
        return (ads.social.select("ad_date", key, "spend")
                .join(known, key, "left_anti")
                .select(F.lit(problem).alias("problem"), F.col(key).alias("id"), "ad_date", "spend"))

    rows = unmatched("campaign_id", ads.campaigns, "campaign").unionByName(
        unmatched("adset_id", ads.adsets, "adset"))
    return rows.groupBy("problem", "id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("spend").alias("total_spend"),
        F.min("ad_date").alias("first_date"), F.max("ad_date").alias("last_date"))


def _platform_rows(ads: AdTables) -> DataFrame:
    social = ads.social.withColumn("media_source", F.lit(SOCIAL))
    search = ads.search.withColumn("media_source", F.lit(SEARCH))
    return social.unionByName(search, allowMissingColumns=True)


def ad_data_quality_daily(ads: AdTables) -> DataFrame:
    """Per platform and day: rows, NULL measures, negative spend, missing tags, repeats.

    Rows are first collapsed to distinct full rows with their copy count
    (one hash aggregate, combined map-side), so repeats are counted without
    a second pass; all other counts are weighted by the copy count.
    """
    rows = _platform_rows(ads)
    all_cols = [c for c in rows.columns]
    copies = rows.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("__copies"))
    n = F.col("__copies")

    def weighted(pred):
        return F.sum(F.when(pred, n).otherwise(F.lit(0)))

    return copies.groupBy("media_source", "ad_date").agg(
        F.sum(n).alias("rows"),
        weighted(F.col("spend").isNull()).alias("null_spend"),
        weighted(F.col("impressions").isNull()).alias("null_impressions"),
        weighted(F.col("clicks").isNull()).alias("null_clicks"),
        weighted(F.col("value").isNull()).alias("null_value"),
        weighted(F.col("spend") < 0).alias("negative_spend"),
        weighted(utm_campaign("url_parameters").isNull()).alias("no_tag"),
        F.sum(n - F.lit(1)).alias("repeated_rows"),
    )


_NAME_SOURCES = (
    ("social_campaign", "campaigns", "campaign_name"),
    ("social_adset", "adsets", "adset_name"),
    ("search_campaign", "search", "campaign_name"),
    ("search_adset", "search", "adset_name"),
)


def normal_name(name) -> F.Column:
    """Trim white space, collapse inner runs to one space, lower-case."""
    trimmed = F.regexp_replace(name, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


def campaign_name_variants(ads: AdTables) -> DataFrame:
    """Names that differ only by case or white space, per kind of name."""
    parts = []
    for kind, table, col in _NAME_SOURCES:
        df = getattr(ads, table)
        parts.append(df.select(F.lit(kind).alias("name_kind"), F.col(col).alias("name"))
                     .where(F.col("name").isNotNull()))
    names = parts[0]
    for p in parts[1:]:
        names = names.unionByName(p)
    # One row per distinct exact name first; the variant list is then built
    # from distinct names only, which is what the report shows.
    per_name = names.groupBy("name_kind", "name").agg(F.count(F.lit(1)).alias("__rows"))
    grouped = (per_name.withColumn("normal_form", normal_name(F.col("name")))
               .groupBy("name_kind", "normal_form")
               .agg(F.count(F.lit(1)).alias("__variants"),
                    F.array_sort(F.collect_list("name")).alias("variants"),
                    F.sum("__rows").alias("rows")))
    return grouped.where(F.col("__variants") >= 2).select(
        "name_kind", "normal_form", "variants", "rows")


def adset_dimension_conflicts(ads: AdTables) -> DataFrame:
    """Ad-set ids present more than once in the dimension, and the facts they multiply."""
    conflicts = (ads.adsets.groupBy("adset_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set("adset_name")).alias("names"),
        F.count_distinct("adset_name").alias("__distinct"),
        F.max(F.col("adset_name").isNull().cast("int")).alias("__has_null"))
        .where(F.col("copies") >= 2))
    same = (F.col("__distinct") + F.col("__has_null")) <= 1
    facts = ads.social.groupBy("adset_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    return (conflicts.join(facts, "adset_id", "left")
            .select("adset_id", "copies", "names", same.alias("same_name"),
                    F.coalesce(F.col("fact_rows"), F.lit(0)).alias("fact_rows")))


def url_parameters_decoded(ads: AdTables) -> DataFrame:
    """Every distinct url_parameters string of both tables, URL-decoded once."""
    urls = (ads.social.select("url_parameters")
            .unionByName(ads.search.select("url_parameters"))
            .where(F.col("url_parameters").isNotNull())
            .distinct())
    return urls.select("url_parameters", url_decode("url_parameters").alias("decoded"))


def utm_parameter_pairs(ads: AdTables) -> DataFrame:
    """One row per '&'-separated piece of every url_parameters string, undecoded."""
    rows = _platform_rows(ads).select("media_source", "ad_date", "url_parameters") \
        .where(F.col("url_parameters").isNotNull())
    pieces = rows.select("media_source", "ad_date", "url_parameters",
                         F.posexplode(F.split("url_parameters", "&", -1)).alias("pos", "piece"))
    has_eq = F.instr("piece", "=") > 0
    key = F.when(has_eq, F.substring_index("piece", "=", 1)).otherwise(F.col("piece"))
    value = F.when(has_eq, F.expr("substr(piece, instr(piece, '=') + 1)"))
    return pieces.select("media_source", "ad_date", "url_parameters",
                         (F.col("pos") + 1).cast("int").alias("position"),
                         key.alias("key"), value.alias("raw_value"))


# --- DuckDB statements of the same results ------------------------------------------------

UNMATCHED_AD_REFERENCES_SQL = """
SELECT problem, id, CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(spend) AS BIGINT) AS total_spend,
       MIN(ad_date) AS first_date, MAX(ad_date) AS last_date
FROM (
  SELECT 'campaign' AS problem, campaign_id AS id, ad_date, spend FROM social_ads_daily f
  WHERE campaign_id IS NULL OR campaign_id NOT IN (SELECT campaign_id FROM social_campaigns WHERE campaign_id IS NOT NULL)
  UNION ALL
  SELECT 'adset', adset_id, ad_date, spend FROM social_ads_daily f
  WHERE adset_id IS NULL OR adset_id NOT IN (SELECT adset_id FROM social_adsets WHERE adset_id IS NOT NULL)
) t
GROUP BY problem, id
"""

AD_DATA_QUALITY_DAILY_SQL = f"""
WITH r AS (
  SELECT 'Facebook Ads' AS media_source, ad_date, campaign_id, adset_id,
         CAST(NULL AS VARCHAR) AS campaign_name, CAST(NULL AS VARCHAR) AS adset_name,
         url_parameters, spend, impressions, reach, clicks, leads, value FROM social_ads_daily
  UNION ALL
  SELECT 'Google Ads', ad_date, NULL, NULL, campaign_name, adset_name,
         url_parameters, spend, impressions, reach, clicks, leads, value FROM search_ads_daily
), d AS (
  SELECT media_source, ad_date, COUNT(*) AS n FROM (SELECT DISTINCT * FROM r) x GROUP BY 1, 2
)
SELECT r.media_source, r.ad_date, CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(*) FILTER (WHERE spend IS NULL) AS BIGINT) AS null_spend,
  CAST(COUNT(*) FILTER (WHERE impressions IS NULL) AS BIGINT) AS null_impressions,
  CAST(COUNT(*) FILTER (WHERE clicks IS NULL) AS BIGINT) AS null_clicks,
  CAST(COUNT(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_value,
  CAST(COUNT(*) FILTER (WHERE spend < 0) AS BIGINT) AS negative_spend,
  CAST(COUNT(*) FILTER (WHERE {tag_sql()} IS NULL) AS BIGINT) AS no_tag,
  CAST(COUNT(*) - ANY_VALUE(d.n) AS BIGINT) AS repeated_rows
FROM r JOIN d ON r.media_source = d.media_source AND r.ad_date = d.ad_date
GROUP BY r.media_source, r.ad_date
"""

AD_FACT_VALIDATION_SQL = f"""
WITH r AS (
  SELECT 'Facebook Ads' AS media_source, ad_date, campaign_id, adset_id,
         CAST(NULL AS VARCHAR) AS campaign_name, CAST(NULL AS VARCHAR) AS adset_name,
         url_parameters, spend, impressions, reach, clicks, leads, value,
         (campaign_id IS NULL OR campaign_id NOT IN (SELECT campaign_id FROM social_campaigns WHERE campaign_id IS NOT NULL)) AS uc,
         (adset_id IS NULL OR adset_id NOT IN (SELECT adset_id FROM social_adsets WHERE adset_id IS NOT NULL)) AS ua,
         FALSE AS mn
  FROM social_ads_daily
  UNION ALL
  SELECT 'Google Ads', ad_date, NULL, NULL, campaign_name, adset_name,
         url_parameters, spend, impressions, reach, clicks, leads, value,
         FALSE, FALSE, (campaign_name IS NULL OR adset_name IS NULL)
  FROM search_ads_daily
), i AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN spend IS NULL OR impressions IS NULL OR reach IS NULL OR clicks IS NULL OR leads IS NULL OR value IS NULL THEN 'null_measure' END,
    CASE WHEN COALESCE(spend < 0, FALSE) OR COALESCE(impressions < 0, FALSE) OR COALESCE(reach < 0, FALSE)
           OR COALESCE(clicks < 0, FALSE) OR COALESCE(leads < 0, FALSE) OR COALESCE(value < 0, FALSE) THEN 'negative_measure' END,
    CASE WHEN clicks > impressions THEN 'clicks_over_impressions' END,
    CASE WHEN reach > impressions THEN 'reach_over_impressions' END,
    CASE WHEN {tag_sql()} IS NULL THEN 'no_campaign_tag' END,
    CASE WHEN uc THEN 'unknown_campaign' END,
    CASE WHEN ua THEN 'unknown_adset' END,
    CASE WHEN mn THEN 'missing_name' END
  ], lambda x: x IS NOT NULL)) AS issues
  FROM r
)
SELECT media_source, ad_date, campaign_id, adset_id, campaign_name, adset_name, url_parameters, issues,
       len(list_filter(issues, lambda x: x NOT IN ('null_measure', 'no_campaign_tag'))) > 0 AS quarantined
FROM i
"""

CAMPAIGN_NAME_VARIANTS_SQL = """
WITH n AS (
  SELECT 'social_campaign' AS name_kind, campaign_name AS name FROM social_campaigns
  UNION ALL SELECT 'social_adset', adset_name FROM social_adsets
  UNION ALL SELECT 'search_campaign', campaign_name FROM search_ads_daily
  UNION ALL SELECT 'search_adset', adset_name FROM search_ads_daily
), f AS (
  SELECT name_kind, name,
         lower(regexp_replace(regexp_replace(name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS normal_form
  FROM n WHERE name IS NOT NULL
)
SELECT name_kind, normal_form, list_sort(list_distinct(list(name))) AS variants, CAST(COUNT(*) AS BIGINT) AS rows
FROM f GROUP BY name_kind, normal_form
HAVING COUNT(DISTINCT name) >= 2
"""

ADSET_DIMENSION_CONFLICTS_SQL = """
SELECT a.adset_id, a.copies, a.names, a.same_name, CAST(COALESCE(f.n, 0) AS BIGINT) AS fact_rows
FROM (
  SELECT adset_id, CAST(COUNT(*) AS BIGINT) AS copies,
         COALESCE(list_sort(list_distinct(list(adset_name) FILTER (WHERE adset_name IS NOT NULL))), []) AS names,
         (COUNT(DISTINCT adset_name) + MAX(CASE WHEN adset_name IS NULL THEN 1 ELSE 0 END)) <= 1 AS same_name
  FROM social_adsets GROUP BY adset_id HAVING COUNT(*) >= 2
) a
LEFT JOIN (SELECT adset_id, COUNT(*) AS n FROM social_ads_daily GROUP BY adset_id) f ON a.adset_id = f.adset_id
"""

URL_PARAMETERS_DECODED_SQL = f"""
SELECT url_parameters, {decode_sql('url_parameters')} AS decoded
FROM (SELECT url_parameters FROM social_ads_daily UNION SELECT url_parameters FROM search_ads_daily) u
WHERE url_parameters IS NOT NULL
"""

UTM_PARAMETER_PAIRS_SQL = """
WITH r AS (
  SELECT 'Facebook Ads' AS media_source, ad_date, url_parameters FROM social_ads_daily
  UNION ALL SELECT 'Google Ads', ad_date, url_parameters FROM search_ads_daily
), p AS (
  SELECT media_source, ad_date, url_parameters,
         CAST(generate_subscripts(string_split(url_parameters, '&'), 1) AS INTEGER) AS position,
         unnest(string_split(url_parameters, '&')) AS piece
  FROM r WHERE url_parameters IS NOT NULL
)
SELECT media_source, ad_date, url_parameters, position,
       CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, 1, strpos(piece, '=') - 1) ELSE piece END AS key,
       CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, strpos(piece, '=') + 1) END AS raw_value
FROM p
"""
