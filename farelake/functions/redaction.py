"""Helpers for redacting route details from shared logs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.text import trim_to_null
from farelake.schemas import SEARCH_KEY
from farelake.vocabulary import PAGINATION_ERROR, TIMEOUT_ERROR

LABEL_DIGITS = 12
# For demos only. This salt is public, so labels derived from it provide no privacy.
DEMO_SALT = "demo-salt"
# The collector generates these messages itself. Other error types may include raw response content.
ERRORS_WITH_DETAIL = (TIMEOUT_ERROR, PAGINATION_ERROR)
URL = r"(?U)https?://\S+"
ROUTE_CODES = r"(?<![\p{L}\p{N}_])[A-Z]{3}-[A-Z]{3}(?![\p{L}\p{N}_])"


def route_label(salt: str, nonstop_only: Column) -> Column:
    """Hash a search to a stable, opaque label. Keep the salt secret: routes and dates are easy to brute-force."""
    nonstop_flag = F.when(nonstop_only, "True").otherwise("False")
    hash_input = F.concat_ws(
        "|",
        F.lit(salt),
        *(F.col(name).cast("string") for name in SEARCH_KEY),
        nonstop_flag
    )
    return F.concat(
        F.lit("route-"), F.substring(F.sha2(hash_input, 256), 1, LABEL_DIGITS)
    )


def redact_error(error_type: Column, message: Column) -> Column:
    """Return the error type. For allowlisted types, append the message with URLs and routes masked."""
    type_name = F.coalesce(trim_to_null(error_type), F.lit("error"))
    without_urls = F.regexp_replace(F.coalesce(message, F.lit("")), URL, "<url>")
    masked = F.regexp_replace(without_urls, ROUTE_CODES, "<route>")
    return F.when(
        type_name.isin(*ERRORS_WITH_DETAIL), F.concat(type_name, F.lit(": "), masked)
    ).otherwise(type_name)
