"""JSON parsing helpers that tolerate schema drift.

Documents are parsed to Spark's VARIANT type and then cast. Unlike ``from_json``, the cast nulls only the
mismatched value and preserves its siblings. Variants also retain JSON types, distinguishing ``12`` from ``"12"``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.arrays import bind

END_SENTINEL = "end of the document"


def allow_duplicate_keys(*dfs: DataFrame) -> None:
    """Allow duplicate JSON keys in each DataFrame's session, keeping the last value. Call before parsing.

    Duplicate keys are valid JSON, but Spark rejects them by default and the setting is session-scoped.
    """
    for df in dfs:
        df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column) -> Column:
    """Parse a string as a variant. Return null unless the entire string is a single valid JSON value.

    ``try_parse_json`` stops after the first value and would accept "429 Too Many Requests". Wrapping the
    input in an array with an end sentinel rejects such trailing content.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_SENTINEL}"]')))
    return bind(
        wrapped,
        lambda pair: F.when(
            field(pair, "[1]", "string") == END_SENTINEL, field(pair, "[0]")
        ),
    )


def parse_with_schema(text: Column, schema: str) -> Column:
    """Parse JSON and cast it to ``schema``. Values that can't be cast become null."""
    return F.try_parse_json(text).try_cast(schema)


def field(document: Column, path: str, data_type: str = "variant") -> Column:
    """Extract the value at a path such as ``data.limits`` or ``[0]``; null if it is missing or can't be cast."""
    return F.try_variant_get(
        document, f"${path}" if path.startswith("[") else f"$.{path}", data_type
    )


def items(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return value.try_cast("array<variant>")


def is_present(value: Column) -> Column:
    """Check whether a value is neither SQL null nor JSON null. Never returns null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def is_object(value: Column) -> Column:
    """Check whether a value is a JSON object. Never returns null."""
    return value.try_cast("struct<any_key: string>").isNotNull()


def has_only_keys(value: Column, allowed_keys: Iterable[str]) -> Column:
    """Check whether a value is a JSON object with no non-null fields outside ``allowed_keys``. Never returns null."""
    allowed_keys = list(allowed_keys)
    unexpected_fields = F.map_filter(
        value.try_cast("map<string, variant>"),
        lambda k, v: ~k.isin(allowed_keys) & is_present(v),
    )
    return F.size(unexpected_fields).eqNullSafe(0)


def json_integer(value: Column) -> Column:
    """Cast a JSON integer to int. Return null for any other type."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def json_number(value: Column) -> Column:
    """Cast a JSON number to double. Return null for any other type."""
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def json_text(value: Column) -> Column:
    """Extract the value of a JSON string. Return null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))
