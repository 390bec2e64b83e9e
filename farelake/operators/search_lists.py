"""Determine which searches in hand-written search lists are still due on a given day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.text import first_match
from farelake.operators.joins import lookup_join
from farelake.schemas import SEARCH_KEY


def compute_list_progress(
    lines: DataFrame, daily_fares: DataFrame, sites: tuple[str, ...] | None = None
) -> DataFrame:
    """Return each valid ``sources.route_config`` line with its ``status`` and, if it is 'due', its ``run_order``.

    One invalid line marks its whole list 'refused', since a partial run would look complete. Otherwise a search is
    'other_site' if its site is not in ``sites``, or 'recorded' if it has any fare that day. Each list was read as a
    single row, so its window partition fits in one task.
    """
    file_window = Window.partitionBy("file_id")
    recorded_searches = daily_fares.select(
        *SEARCH_KEY, F.lit(True).alias("recorded")
    ).distinct()
    status_conditions = {
        "refused": F.count("error").over(file_window) > 0,
        "other_site": F.lit(False) if sites is None else ~F.col("site").isin(*sites),
        "recorded": F.col("recorded"),
    }
    is_due = F.col("status") == "due"
    return (
        lookup_join(lines, recorded_searches, SEARCH_KEY, "left")
        .withColumn("status", first_match(status_conditions, "due"))
        .withColumn(
            "run_order",
            F.when(is_due, F.count_if(is_due).over(file_window.orderBy("line"))).cast(
                "int"
            ),
        )
        .filter(F.col("error").isNull())
        .drop("error", "recorded")
    )
