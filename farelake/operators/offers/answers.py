"""Helpers for building requests, selecting the latest readable response to each, and parsing its body."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.documents import parse_with_schema

REQUEST_KEY_COLUMNS = ["search_id", "request_kind", "request_key"]


def build_requests(
    df: DataFrame, kind: str | Column, key: Column | None = None
) -> DataFrame:
    """Build one request per input row, for that row's search."""
    return df.select("search_id", F.lit(kind), F.lit(key).cast("string")).toDF(
        *REQUEST_KEY_COLUMNS
    )


def last_readable_value(value: str | Column, request_kind: str | None = None) -> Column:
    """Build an aggregate that returns ``value`` from a request's latest readable reply, or null if it has none."""
    is_eligible = F.col("readable")
    if request_kind is not None:
        is_eligible &= F.col("request_kind") == request_kind
    return F.max_by(value, F.when(is_eligible, F.col("response_id")))


def get_latest_readable_bodies(
    replies: DataFrame, request_kind: str, *group_cols: str
) -> DataFrame:
    """Return the latest readable ``body`` for the given request kind, per search and ``group_cols``."""
    readable_replies = replies.filter(
        F.col("readable") & (F.col("request_kind") == request_kind)
    )
    return readable_replies.groupBy("search_id", *group_cols).agg(
        last_readable_value("body").alias("body")
    )


def with_search_columns(df: DataFrame, searches: DataFrame, *columns: str) -> DataFrame:
    """Add the given columns from ``searches``, joining on ``search_id``.

    Response bodies compress so well that Spark would mistake them for the small side and broadcast them. They
    are already partitioned by search, so a sort-merge join only has to shuffle the searches.
    """
    return df.join(searches.select("search_id", *columns).hint("merge"), "search_id")


def parse_body(df: DataFrame, schema: str) -> DataFrame:
    """Parse ``body`` once with the given struct schema and replace it with its top-level fields."""
    return df.select(
        "*", F.inline(F.array(parse_with_schema(F.col("body"), schema)))
    ).drop("body")
