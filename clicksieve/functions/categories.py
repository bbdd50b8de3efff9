"""Category sets, represented as sorted arrays of distinct IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def category_set(ids: Column | str = "category_ids") -> Column:
    """Deduplicate an array of IDs, drop nulls and sort in ascending order."""
    return F.sort_array(F.array_except(ids, F.array(F.lit(None).cast("long"))))


def category_count(ids: Column | str = "category_ids") -> Column:
    """Return the size of a category set."""
    return F.size(ids).cast("long")


def format_categories(ids: str = "category_ids") -> Column:
    """Format a category set as a comma-separated string."""
    return F.array_join(F.col(ids).cast("array<string>"), ",")
