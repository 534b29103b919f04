"""Declared schemas of the input tables.

Every field is nullable; reading with a declared schema avoids inference
and keeps ``table_suffix`` a string even when it is a partition column.
"""

from pyspark.sql import types as T

AD_MEASURES = ("spend", "impressions", "reach", "clicks", "leads", "value")

SOCIAL_CAMPAIGNS = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("campaign_name", T.StringType()),
])

SOCIAL_ADSETS = T.StructType([
    T.StructField("adset_id", T.LongType()),
    T.StructField("adset_name", T.StringType()),
])

_MEASURE_FIELDS = [T.StructField(m, T.IntegerType()) for m in AD_MEASURES]

SOCIAL_ADS_DAILY = T.StructType([
    T.StructField("ad_date", T.DateType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("adset_id", T.LongType()),
    T.StructField("url_parameters", T.StringType()),
    *_MEASURE_FIELDS,
])

SEARCH_ADS_DAILY = T.StructType([
    T.StructField("ad_date", T.DateType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("adset_name", T.StringType()),
    T.StructField("url_parameters", T.StringType()),
    *_MEASURE_FIELDS,
])

EVENT_PARAM = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StructType([
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
    ])),
])

WEB_EVENTS = T.StructType([
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("event_params", T.ArrayType(EVENT_PARAM)),
    T.StructField("geo", T.StructType([T.StructField("country", T.StringType())])),
    T.StructField("device", T.StructType([T.StructField("category", T.StringType())])),
    T.StructField("traffic_source", T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("table_suffix", T.StringType()),
])

WEB_PURCHASES = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("user_pseudo_id", T.StringType()),
    WEB_EVENTS["traffic_source"],
    T.StructField("purchase_revenue", T.LongType()),
])

LOADED_WEB_EVENTS = T.StructType(list(WEB_EVENTS.fields) + [T.StructField("event_date", T.DateType())])

SCHEMAS = {
    "social_campaigns": SOCIAL_CAMPAIGNS,
    "social_adsets": SOCIAL_ADSETS,
    "social_ads_daily": SOCIAL_ADS_DAILY,
    "search_ads_daily": SEARCH_ADS_DAILY,
    "web_events": WEB_EVENTS,
    "web_purchases": WEB_PURCHASES,
}
