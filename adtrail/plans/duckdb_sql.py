"""Shared fragments of the DuckDB statements that restate the reports.

Each report module keeps, beside its Spark code, a SQL constant stating
the same result for DuckDB over the same tables (registered as views under
their table names). Tests run both and compare. The fragments here spell
the reports' column rules in DuckDB's dialect.
"""

AD_MEASURES = ("spend", "impressions", "reach", "clicks", "leads", "value")


def tag_sql(col: str = "url_parameters", stops: str = "&#$", name: str = "utm_campaign") -> str:
    """Campaign tag, or another UTM parameter: capture, lower-case, 'nan' to NULL, then decode once."""
    pattern = f"{name}=([^{stops}]+)"
    raw = (f"(CASE WHEN regexp_matches({col}, '{pattern}') "
           f"THEN lower(regexp_extract({col}, '{pattern}', 1)) END)")
    return f"(CASE WHEN {raw} <> 'nan' THEN url_decode(replace({raw}, '+', ' ')) END)"


def decode_sql(col: str) -> str:
    return f"(CASE WHEN {col} <> '' THEN url_decode(replace({col}, '+', ' ')) END)"


def round_ratio_sql(num: str, den: str, scale: int) -> str:
    """round(scale*num/den, 2) half away from zero, exact, NULL unless den > 0."""
    n = f"(CAST({num} AS HUGEINT) * {scale * 200})"
    d = f"CAST({den} AS HUGEINT)"
    q = (f"(CASE WHEN {n} >= 0 THEN ({n} + {d}) // (2 * {d}) "
         f"ELSE -((-{n} + {d}) // (2 * {d})) END)")
    return (f"(CASE WHEN {den} > 0 THEN CAST(CAST({q} AS DECIMAL(38,0)) "
            f"* CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END)")


def kpis_sql(spend="total_spend", impressions="total_impressions", clicks="total_clicks",
             value="total_value") -> str:
    return ",\n  ".join([
        f"{round_ratio_sql(clicks, impressions, 100)} AS ctr",
        f"{round_ratio_sql(spend, clicks, 1)} AS cpc",
        f"{round_ratio_sql(spend, impressions, 1000)} AS cpm",
        f"{round_ratio_sql(value, spend, 100)} AS romi",
    ])


def stacked_facts_sql(zero_fill: bool = True) -> str:
    """Both ad tables stacked, with media_source and the daily campaign tag."""
    def m(c):
        return f"COALESCE({c}, 0) AS {c}" if zero_fill else c
    measures = ", ".join(m(c) for c in AD_MEASURES)
    return (
        "SELECT ad_date, 'Facebook Ads' AS media_source, url_parameters, "
        f"{tag_sql()} AS utm_campaign, {tag_sql(stops='&')} AS utm_campaign_monthly, {measures} "
        "FROM social_ads_daily "
        "UNION ALL "
        "SELECT ad_date, 'Google Ads' AS media_source, url_parameters, "
        f"{tag_sql()} AS utm_campaign, {tag_sql(stops='&')} AS utm_campaign_monthly, {measures} "
        "FROM search_ads_daily"
    )


def totals_sql() -> str:
    return ("CAST(SUM(spend) AS BIGINT) AS total_spend, "
            "CAST(SUM(impressions) AS BIGINT) AS total_impressions, "
            "CAST(SUM(clicks) AS BIGINT) AS total_clicks, "
            "CAST(SUM(value) AS BIGINT) AS total_value")


def param_sql(key: str, slot: str, params: str = "event_params") -> str:
    """Slot of the first parameter entry with the key; NULL when absent."""
    return f"(list_filter({params}, lambda p: p.key = '{key}')[1]).value.{slot}"


def site_orders_sql(**fields: str) -> str:
    """One row per order, with the fields of its earliest report and its greatest revenue."""
    order = ", ".join(f"{field} NULLS LAST" for field in fields.values())
    picked = ", ".join(f"first({field} ORDER BY event_timestamp, {order}) AS {name}" for name, field in fields.items())
    return (f"SELECT transaction_id, min(event_timestamp) AS ordered_at, CAST(coalesce(max(purchase_revenue), 0) AS BIGINT) AS revenue, {picked} "
            "FROM web_purchases GROUP BY transaction_id")
