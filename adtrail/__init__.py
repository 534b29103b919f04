"""adtrail: marketing and web analytics reports as Spark DataFrame jobs.

The package turns raw ad-platform exports (daily social and search ad
delivery) and a nested clickstream event export into the reports a
marketing team reads: spend and KPI roll-ups per campaign, decoded UTM
campaign tags, month-over-month trends, funnel conversion, landing-page
conversion and engagement/purchase correlation.

Layout:
    sources    declared schemas, table and shard readers, report writers
    functions  column-level building blocks (URL decoding, KPIs, params)
    operators  reusable DataFrame operators (joins, distinct counts, windows)
    plans      the reports themselves, one function per report
    streaming  Structured Streaming versions of the incremental jobs
    jobs       one entry point per report taking (spark, tables_root)
"""

__version__ = "0.1.0"
