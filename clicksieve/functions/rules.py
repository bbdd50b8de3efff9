"""The three abuse rules, evaluated on rows with `events`, `clicks`, `views` and `categories`.

Each rule compares one metric with one limit, so the rules are monotonic: an IP address violates
a rule in some window if and only if its maximum value for that metric exceeds the limit.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicksieve.settings import RuleLimits

METRICS = ("events", "click_view", "categories")

_MAX_LONG = 2**63 - 1


def clicks_per_view() -> Column:
    """Return integer clicks per view (7 clicks / 2 views = 3), or null if there are no views."""
    return F.expr("clicks div nullif(views, 0)")


def click_view_metric() -> Column:
    """Return clicks per view, treating zero views as exceeding every limit."""
    return F.coalesce(clicks_per_view(), F.lit(_MAX_LONG))


def evaluate_rules(
    limits: RuleLimits | Column, click_view: Column | None = None
) -> dict[str, Column]:
    """Map each rule name to a boolean column indicating whether the rule fires.

    `limits` may also be a struct column with the fields of `RuleLimits`. Pass `click_view` for
    rows that have the precomputed metric instead of clicks and views.
    """
    click_view = click_view_metric() if click_view is None else click_view
    return {
        "event_rate": F.col("events") > limits.event_rate,
        "click_view": click_view > limits.click_view_rate,
        "categories": F.col("categories") > limits.categories_rate,
    }


def rule_flag_columns(limits: RuleLimits) -> dict[str, Column]:
    """Return the rule flags, keyed by the column names `by_<rule>`."""
    return {f"by_{rule}": fired for rule, fired in evaluate_rules(limits).items()}


def is_flagged(limits: RuleLimits | Column, click_view: Column | None = None) -> Column:
    """Return whether any rule fires."""
    return reduce(operator.or_, evaluate_rules(limits, click_view).values())


def score(limits: RuleLimits) -> Column:
    """Return the number of rules that fire."""
    return reduce(
        operator.add, (fired.cast("int") for fired in evaluate_rules(limits).values())
    )


def flag_reasons(limits: RuleLimits) -> Column:
    """Return the comma-separated names of the rules that fire."""
    return F.concat_ws(
        ",", *(F.when(fired, rule) for rule, fired in evaluate_rules(limits).items())
    )
