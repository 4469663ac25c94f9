"""Ad log jobs: URL parts, partitioned storage, cleansing and cost by domain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.urls import query_param, url_host
from ..sources.files import round_trip
from ..sources.tables import read_table

AD_COLUMNS = ["ad_id", "log_date", "pubid", "advertiserid", "keyword", "host", "country"]


def with_url_parts(ads: DataFrame, keyword: str = "keyword", country: str = "country") -> DataFrame:
    """Ad rows with keyword, host and country taken from the URL as written."""
    return ads.select(
        "ad_id", "log_date", "pubid", "advertiserid",
        query_param("url", keyword).alias("keyword"),
        url_host("url").alias("host"),
        query_param("url", country).alias("country"),
    )


def ad_log_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ad log with keyword, host and country, stored partitioned by host and country.

    Rows are rebalanced by the partition columns before the write, so each
    task writes few partition folders and a dominant host is split over tasks.
    """
    return stored_by_host(spark, with_url_parts(read_table(spark, base_dir, "ad_log")))


def stored_by_host(spark: SparkSession, parts: DataFrame) -> DataFrame:
    """Ad rows written in a folder for each host and country, and read back.

    A folder's name can't tell an empty value from a missing one, so the folders go by
    columns of their own, ``by_host`` and ``by_country``, and the values stay in the files.
    """
    named = parts.withColumn("by_host", F.col("host")).withColumn("by_country", F.col("country"))
    return round_trip(spark, named, "ad_log_by_host", partition_by=["by_host", "by_country"]).select(*parts.columns)


# DuckDB: URL parts by the same patterns as the Spark job.
AD_LOG_PARTITION_SQL = r"""
WITH a AS (SELECT *, CASE WHEN regexp_matches(url, '^[^?#]*\?') THEN regexp_extract(url, '^[^?#]*\?([^#]*)', 1) END AS q
           FROM ad_log)
SELECT ad_id, log_date, pubid, advertiserid,
  CASE WHEN regexp_matches(q, '(?:^|&)keyword=([^&]*)') THEN regexp_extract(q, '(?:^|&)keyword=([^&]*)', 1) END AS keyword,
  CASE WHEN regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)')
       THEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1) END AS host,
  CASE WHEN regexp_matches(q, '(?:^|&)country=([^&]*)') THEN regexp_extract(q, '(?:^|&)country=([^&]*)', 1) END AS country
FROM a
"""


def ad_cost_by_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and total click cost per URL host and country.

    The log is first counted per (ad, host, country), so the join with the cost
    table moves one row per distinct triple; a dominant ad is collapsed by the
    partial aggregate before any shuffle.
    """
    ads = read_table(spark, base_dir, "ad_log")
    per_ad = ads.groupBy(
        "ad_id", url_host("url").alias("domain"), query_param("url", "country").alias("country")
    ).agg(F.count(F.lit(1)).alias("_rows"))
    costs = read_table(spark, base_dir, "ad_costs").select("ad_id", "cpc")
    joined = per_ad.join(costs, "ad_id", "left")
    return joined.groupBy("domain", "country").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.sum(F.col("_rows") * F.col("cpc")).cast("bigint").alias("total_cost"),
    )


AD_COST_BY_DOMAIN_SQL = f"""
WITH p AS ({AD_LOG_PARTITION_SQL}),
h AS (SELECT p.host AS domain, p.country, c.cpc FROM p LEFT JOIN ad_costs c ON p.ad_id = c.ad_id)
SELECT domain, country, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(SUM(cpc) AS BIGINT) AS total_cost
FROM h GROUP BY 1, 2
"""


def ad_log_cleanse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct upper-cased ad rows on '.com' hosts, with keyword, host and country."""
    ads = read_table(spark, base_dir, "ad_log")
    upper = ads.select(
        "ad_id", F.upper("url").alias("url"), "log_date",
        F.upper("pubid").alias("pubid"), F.upper("advertiserid").alias("advertiserid"),
    )
    com = upper.where(F.coalesce(url_host("url").endswith(".COM"), F.lit(False))).distinct()
    return with_url_parts(com, keyword="KEYWORD", country="COUNTRY").select(*AD_COLUMNS)


AD_LOG_CLEANSE_SQL = r"""
WITH u AS (SELECT DISTINCT ad_id, upper(url) AS url, log_date, upper(pubid) AS pubid, upper(advertiserid) AS advertiserid
           FROM ad_log),
h AS (SELECT *, CASE WHEN regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)')
                THEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1) END AS host,
             CASE WHEN regexp_matches(url, '^[^?#]*\?') THEN regexp_extract(url, '^[^?#]*\?([^#]*)', 1) END AS q
      FROM u)
SELECT ad_id, log_date, pubid, advertiserid,
  CASE WHEN regexp_matches(q, '(?:^|&)KEYWORD=([^&]*)') THEN regexp_extract(q, '(?:^|&)KEYWORD=([^&]*)', 1) END AS keyword,
  host,
  CASE WHEN regexp_matches(q, '(?:^|&)COUNTRY=([^&]*)') THEN regexp_extract(q, '(?:^|&)COUNTRY=([^&]*)', 1) END AS country
FROM h WHERE ends_with(host, '.COM')
"""


def ad_keyword_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and click cost per percent-decoded keyword and country.

    The log is counted per (ad, raw keyword, country) first, so the cost join
    moves one row per distinct triple; keywords are decoded after that, once
    per distinct value.  A keyword that does not decode stays as written.
    """
    ads = read_table(spark, base_dir, "ad_log")
    per_ad = ads.groupBy(
        "ad_id", query_param("url", "keyword").alias("raw_keyword"), query_param("url", "country").alias("country")
    ).agg(F.count(F.lit(1)).alias("_rows"))
    costs = read_table(spark, base_dir, "ad_costs").select("ad_id", "cpc")
    joined = per_ad.join(costs, "ad_id", "left").withColumn(
        "keyword", F.coalesce(F.try_url_decode("raw_keyword"), F.col("raw_keyword"))
    )
    return joined.groupBy("keyword", "country").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.sum(F.col("_rows") * F.col("cpc")).cast("bigint").alias("total_cost"),
    )


AD_KEYWORD_SPEND_SQL = f"""
WITH p AS ({AD_LOG_PARTITION_SQL}),
h AS (SELECT COALESCE(TRY(url_decode(p.keyword)), p.keyword) AS keyword, p.country, c.cpc
      FROM p LEFT JOIN ad_costs c ON p.ad_id = c.ad_id)
SELECT keyword, country, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(SUM(cpc) AS BIGINT) AS total_cost
FROM h GROUP BY 1, 2
"""
