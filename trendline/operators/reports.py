"""Text renderings of results as report lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.functions import percent_hundredths, hundredths_text


def overlap_lines(overlap: DataFrame, b: str) -> DataFrame:
    """(category, line): ``Music; total: 3588; 88.27% in GB``."""
    pct_text = hundredths_text(percent_hundredths("shared", "total"))
    return overlap.select(
        "category",
        F.format_string("%s; total: %d; %s%% in %s", F.col("category"), F.col("total"),
                        pct_text, F.lit(b)).alias("line"))


CATEGORY_OVERLAP_REPORT_SQL = """
WITH clean AS (
  SELECT NULLIF(regexp_replace(video_id, '^[ \\t]+|[ \\t]+$', '', 'g'), '') AS video_id,
         NULLIF(regexp_replace(category, '^[ \\t]+|[ \\t]+$', '', 'g'), '') AS category,
         regexp_replace(country, '^[ \\t]+|[ \\t]+$', '', 'g') AS country
  FROM trending_log),
rows AS (SELECT * FROM clean WHERE video_id IS NOT NULL AND category IS NOT NULL),
counted AS (
  SELECT category,
         count(*) FILTER (WHERE country = 'US') AS total,
         count(*) FILTER (WHERE country = 'GB' AND video_id IN (
           SELECT video_id FROM rows WHERE country = 'US')) AS shared
  FROM rows GROUP BY category),
h AS (SELECT category, total, (20000 * shared + total) // (2 * total) AS h
      FROM counted WHERE total > 0)
SELECT category || '; total: ' || total::VARCHAR || '; ' || (h // 100)::VARCHAR || '.'
       || lpad((h % 100)::VARCHAR, 2, '0') || '% in GB' AS line
FROM h
"""
