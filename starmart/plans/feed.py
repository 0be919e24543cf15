"""Landing-feed jobs: validation, replays and staging of new feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.sources import feed
from starmart.sources.tables import read_table


def feed_validation(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines that cannot be staged because a number does not parse."""
    return feed.invalid_lines(feed.distinct_lines(read_table(spark, root, "sale_feed")))


# A number passes when blank, or when its trimmed text matches the pattern and fits the type.
_QTY_OK = "(trim(quantity) = '' OR quantity IS NULL OR (regexp_full_match(trim(quantity), '-?[0-9]+') AND try_cast(trim(quantity) AS BIGINT) IS NOT NULL))"
_PRICE_OK = "(trim({c}) = '' OR {c} IS NULL OR (regexp_full_match(trim({c}), '-?[0-9]+([.][0-9]{{1,2}}0*)?') AND try_cast(trim({c}) AS DECIMAL(18,2)) IS NOT NULL))"

FEED_VALIDATION_SQL = f"""SELECT file_name, line_no,
  CASE WHEN NOT {_QTY_OK} THEN 'quantity' WHEN NOT {_PRICE_OK.format(c='unit_price')} THEN 'unit_price'
       ELSE 'total_amount' END AS failed_column,
  CASE WHEN NOT {_QTY_OK} THEN quantity WHEN NOT {_PRICE_OK.format(c='unit_price')} THEN unit_price
       ELSE total_amount END AS value
FROM (SELECT DISTINCT * FROM sale_feed)
WHERE NOT ({_QTY_OK} AND {_PRICE_OK.format(c='unit_price')} AND {_PRICE_OK.format(c='total_amount')})"""


def feed_replays(spark: SparkSession, root: str) -> DataFrame:
    """Landing files delivered more than once."""
    return feed.feed_replays(read_table(spark, root, "sale_feed"))


FEED_REPLAYS_SQL = """SELECT file_name, count(*) AS lines, sum(c)::BIGINT AS stored_rows, max(c)::BIGINT AS deliveries
FROM (SELECT file_name, line_no, count(*) AS c FROM sale_feed GROUP BY 1, 2)
GROUP BY file_name HAVING max(c) > 1"""
