"""SQL functions for analysts who query tables with Spark SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

# The body mirrors adtrail.functions.urls.url_decode: escape stray '%', then
# decode once; NULL and '' give NULL (the function is NULL-strict).
URL_DECODE_BODY = (
    "CASE WHEN p <> '' THEN url_decode(regexp_replace(p, '%(?![0-9a-fA-F]{2})', '%25')) END"
)


def register_sql_functions(spark: SparkSession, name: str = "urldecode",
                           temporary: bool = True) -> str:
    """Create or replace a named URL-decode function callable from SQL.

    ``SELECT urldecode(url_parameters) FROM social_ads_daily`` then decodes
    with the same rules as the DataFrame API.
    """
    kind = "TEMPORARY FUNCTION" if temporary else "FUNCTION"
    spark.sql(
        f"CREATE OR REPLACE {kind} {name}(p STRING) RETURNS STRING RETURN {URL_DECODE_BODY}"
    )
    return name
