"""Strict parsers for user input and log text.

Spark's casts are too permissive ("2026-1" casts to a date and "1d" to a number), so each parser
validates the format first. Patterns end in ``\\z`` because ``$`` also matches before a trailing newline.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.arrays import bind

NUMBER = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,2})? *\z"
DATE = r"^ *\d{4}-\d\d-\d\d *\z"
# Matches a CSV field and its trailing comma. Possessive quantifiers avoid stack overflow on long quoted fields.
CSV_FIELD = r'("(?:[^"]++|"")*+"[^,]*+|[^,]*+),'
CSV_QUOTES = r'^"((?:[^"]++|"")*+)"'
WEEKDAY_NAMES = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces. Return null if the result is empty."""
    return null_if_empty(F.trim(text))


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only spaces. Never returns null."""
    return text.isNull() | (F.trim(text) == "")


def first_match(
    conditions_by_label: dict[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, falling back to ``otherwise``."""
    (label, condition), *remaining_cases = conditions_by_label.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def strict_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date. Return null if invalid."""
    return F.when(text.rlike(DATE), text.try_cast("date"))


def strict_number(text: Column, data_type: str = "double") -> Column:
    """Parse a number in decimal or scientific notation. Return null if invalid."""
    return F.when(text.rlike(NUMBER), F.trim(text).try_cast(data_type))


def strict_integer(text: Column) -> Column:
    """Parse an integer, accepting forms like ``12.0``. Return null if invalid."""
    number = strict_number(text)
    return F.when(number % 1 == 0, number.try_cast("int"))


def strict_flag(text: Column) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive) as a boolean. Return null if invalid."""
    normalised = F.lower(F.trim(text))
    return F.when(normalised.isin("true", "false"), normalised == "true")


def log_number(text: Column) -> Column:
    """Parse a run-log field as an integer, truncating toward zero. Unparseable values default to 0."""
    return F.coalesce(
        strict_number(text, "decimal(38,19)").try_cast("bigint"), F.lit(0)
    )


def weekday_from_name(text: Column) -> Column:
    """Map an English weekday name, or a prefix of at least three letters, to 0 (Monday) to 6; null if invalid."""
    prefixes = [
        (name[:end], day)
        for day, name in enumerate(WEEKDAY_NAMES)
        for end in range(3, len(name) + 1)
    ]
    weekday_map = F.expr(
        "map({})".format(", ".join(f"'{prefix}', {day}" for prefix, day in prefixes))
    )
    return weekday_map[F.lower(F.trim(text))]


def lines(content: Column) -> Column:
    """Split file content on LF or CRLF, dropping empty lines and any leading byte order mark."""
    return F.array_remove(F.split(F.ltrim(content, F.lit("\ufeff")), r"\r?\n"), "")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of unquoted fields.

    ``from_csv`` requires a fixed schema, so it can't handle files with differing headers.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(field, CSV_QUOTES, "$1"), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    return F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CSV_FIELD)), unquote
    )


def column_positions(header: Column, column_names: list[str]) -> Column:
    """Return the zero-based index of each named column in a CSV header, or -1 if it is missing."""
    return F.transform(
        F.lit(column_names), lambda name: F.array_position(header, name).cast("int") - 1
    )


def parse_csv_fields(line: Column, positions: Column) -> Column:
    """Extract the CSV fields at the indices from ``column_positions``. Missing or empty fields become null."""
    return bind(
        csv_fields(line),
        lambda fields: F.transform(
            positions, lambda i: null_if_empty(F.get(fields, i))
        ),
    )
