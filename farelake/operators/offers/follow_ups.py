"""Determine which requests the collectors still need to send.

Most sites need several requests per search, depending on the first response: further pages, a nonstop-only
pass, or the return flights for an outbound leg. Computing these here means the collectors only have to fetch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.offers.answers import REQUEST_KEY_COLUMNS, last_readable_value
from farelake.operators.offers.normalise import for_each_format
from farelake.schemas import SEARCH_KEY

# Retrying after these responses can't succeed, and retrying after a CAPTCHA prolongs the block.
NON_RETRYABLE_KINDS = ("captcha", "key_rejected", "quota")


def find_pending_requests(searches: DataFrame, replies: DataFrame) -> DataFrame:
    """Return required requests that lack a successful response, excluding searches with a non-retryable error.

    A polled page is keyed by page number and counts as answered once a complete response has arrived.
    """
    required_requests = for_each_format(
        searches,
        replies,
        lambda site_format, *site_inputs: site_format.requests(*site_inputs),
    )
    request_key = F.when(
        F.col("poll.complete"), F.col("poll.page_number").cast("string")
    ).otherwise(F.col("request_key"))
    received_replies = replies.withColumn("request_key", request_key).select(
        *REQUEST_KEY_COLUMNS, "response_id", "readable", "error_answer"
    )
    non_retryable_searches = (
        replies.filter(F.col("kind").isin(*NON_RETRYABLE_KINDS))
        .select("search_id")
        .distinct()
    )
    return (
        required_requests.withColumn("needed", F.lit(True))
        .unionByName(received_replies, allowMissingColumns=True)
        .groupBy(*REQUEST_KEY_COLUMNS)
        .agg(
            F.bool_or("needed").alias("needed"),
            last_readable_value("error_answer").eqNullSafe(False).alias("answered"),
        )
        .filter("needed AND NOT answered")
        .join(
            searches.join(non_retryable_searches, "search_id", "left_anti"), "search_id"
        )
        .select(*REQUEST_KEY_COLUMNS, *SEARCH_KEY)
    )
