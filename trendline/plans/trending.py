"""Trending-log jobs bound to a table folder.

Each function takes a session and the folder holding the tables
(``<base_dir>/<table>.parquet``) and returns the job's result as a lazy
DataFrame with the documented columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendline.operators import curves, forecast, growth, overlap, quality, sketches, trending_stats
from trendline.operators.reports import overlap_lines
from trendline.sources import read_trending_log, read_video_categories


def category_overlap(spark: SparkSession, base_dir: str, a: str = "US", b: str = "GB") -> DataFrame:
    """Per category: A's rows, B's rows whose video also trends in A, and their share in percent."""
    return overlap.category_overlap(read_trending_log(spark, base_dir), a, b)


def category_overlap_distinct(spark: SparkSession, base_dir: str, a: str = "US",
                              b: str = "GB") -> DataFrame:
    """Per category: A's distinct videos, how many of them also trend in B, and the share."""
    return overlap.category_overlap_distinct(read_trending_log(spark, base_dir), a, b)


def overlap_rows(spark: SparkSession, base_dir: str, a: str = "US", b: str = "GB") -> DataFrame:
    """The rows the overlap counts: every A row plus every B row whose video trends in A."""
    return overlap.overlap_rows(read_trending_log(spark, base_dir), a, b)


def distinct_videos(spark: SparkSession, base_dir: str, country: str = "US") -> DataFrame:
    """Videos with at least one row in the country, with their row counts."""
    return overlap.distinct_videos(read_trending_log(spark, base_dir), country)


def count_by_category(spark: SparkSession, base_dir: str, a: str = "US",
                      b: str = "GB") -> DataFrame:
    """Per category, the rows of each of the two countries, without a membership test."""
    return overlap.count_by_category(read_trending_log(spark, base_dir), a, b)


def category_overlap_all_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The row-counting overlap for every ordered pair of the five main countries."""
    return overlap.category_overlap_all_pairs(read_trending_log(spark, base_dir))


def country_pair_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ordered country pair, how many of A's distinct videos also trend in B."""
    return overlap.country_pair_reach(read_trending_log(spark, base_dir))


def approx_category_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct-video overlap estimated with HyperLogLog sketches."""
    return overlap.approx_category_overlap(read_trending_log(spark, base_dir))


def category_overlap_report(spark: SparkSession, base_dir: str, a: str = "US",
                            b: str = "GB") -> DataFrame:
    """Report lines ``Music; total: 3588; 88.27% in GB`` of the overlap."""
    return overlap_lines(category_overlap(spark, base_dir, a, b), b).select("line")


def view_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose views grew more than tenfold from their first to their second record, ranked."""
    return growth.view_growth(read_trending_log(spark, base_dir))


def view_growth_lexical(spark: SparkSession, base_dir: str) -> DataFrame:
    """The view growth result ranked with the percentages compared as text."""
    return growth.view_growth(read_trending_log(spark, base_dir), order="lexical")


def view_growth_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """View growth as report lines ``CA;  <video>, 8538.07%`` with their positions."""
    return growth.growth_lines(view_growth(spark, base_dir))


def view_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each (country, video) key's views in record order."""
    return growth.view_series(read_trending_log(spark, base_dir))


def first_two_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each key's first and second views and its number of records."""
    return growth.first_two_views(read_trending_log(spark, base_dir))


def repeated_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys with at least two records."""
    return growth.repeated_keys(read_trending_log(spark, base_dir))


def growth_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the first-to-second view ratios spread over three bands, per country."""
    return growth.growth_buckets(read_trending_log(spark, base_dir))


def growth_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tenfold-growth keys counted per country and first-record category."""
    return growth.growth_by_category(read_trending_log(spark, base_dir))


def daily_trending_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and distinct videos per country and list day."""
    return trending_stats.daily_trending_counts(read_trending_log(spark, base_dir))


def category_share_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's share of its country's records."""
    return trending_stats.category_share_by_country(read_trending_log(spark, base_dir))


def top_channels_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten channels with the most distinct videos per country."""
    return trending_stats.top_channels_by_country(read_trending_log(spark, base_dir))


def engagement_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likes and comments per view for each category."""
    return trending_stats.engagement_by_category(read_trending_log(spark, base_dir))


def tag_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty tags carried by the most distinct videos per country."""
    return trending_stats.tag_frequency(read_trending_log(spark, base_dir))


def multi_category_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Videos filed under two or more categories, with their country counts."""
    return trending_stats.multi_category_videos(read_trending_log(spark, base_dir))


def video_country_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video: countries, records, first and last list day."""
    return trending_stats.video_country_reach(read_trending_log(spark, base_dir))


def cross_country_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ordered country pair, the days a video takes to reach B's list after A's."""
    return trending_stats.cross_country_lag(read_trending_log(spark, base_dir))


def days_to_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from publication to a video's first list day, per country."""
    return trending_stats.days_to_trend(read_trending_log(spark, base_dir))


def trending_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive list days per video and country."""
    return trending_stats.trending_streaks(read_trending_log(spark, base_dir))


def trending_clean_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The key columns of every row, cleaned, with the list date parsed."""
    return quality.clean_projection(read_trending_log(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that arrived more than two days after their list day began."""
    return quality.late_arrivals(read_trending_log(spark, base_dir))


def duplicate_crawls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of rows identical in every column but seq and arrival time."""
    return quality.duplicate_crawls(read_trending_log(spark, base_dir))


def category_label_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose category id is unknown for the country or whose name differs from the list."""
    return quality.category_label_mismatch(read_trending_log(spark, base_dir),
                                           read_video_categories(spark, base_dir))


def channel_growth_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each channel's share of its country's tenfold-growth videos."""
    return growth.channel_growth_share(read_trending_log(spark, base_dir))


def video_first_seen_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours from a video's publication to its first trending record per country."""
    return growth.first_seen_latency(read_trending_log(spark, base_dir))


def view_growth_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median views per country and day since a video's first list day, relative to that day."""
    return curves.view_growth_curve(read_trending_log(spark, base_dir))


def next_views_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views at the second trending record, forecast for videos of the latest 30 days."""
    return forecast.next_views_forecast(read_trending_log(spark, base_dir))


def next_views_forecast_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median error of that forecast, beside the error of forecasting no change."""
    return forecast.forecast_error(next_views_forecast(spark, base_dir))


def missing_list_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of days on which a country's list was not crawled."""
    return curves.missing_list_days(read_trending_log(spark, base_dir))


def trending_snapshot_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curated snapshot: one latest-arriving row per country, video and list day."""
    return quality.trending_snapshot(read_trending_log(spark, base_dir))


def approx_distinct_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct videos per country and month, estimated with HyperLogLog."""
    return sketches.approx_distinct_videos(read_trending_log(spark, base_dir))


def approx_view_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of views per category, approximately."""
    return sketches.approx_view_quantiles(read_trending_log(spark, base_dir))


def approx_top_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heavy-hitter tags per country from mergeable Misra-Gries summaries."""
    return sketches.approx_top_tags(read_trending_log(spark, base_dir))
