"""Tune the three rule limits against labels with an exhaustive grid search."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.literals import create_literal_df
from clicksieve.session import materialize

PARAM_GRID = {
    "event_rate": range(25, 1001, 25),
    "click_view_rate": range(1, 31),
    "categories_rate": range(1, 31),
}

_SPLITS = {"train": "not holdout", "holdout": "holdout"}


def fit_limits(
    windows: DataFrame, labels: DataFrame, grid: Mapping[str, range] = PARAM_GRID
) -> DataFrame:
    """Return a single row with the limits from `grid` that maximize F1 on the training labels.

    Ties go to the higher limits. Unlike in the detectors, a window with no views is treated as
    having one, since a single click would otherwise exceed every click/view limit.

    To avoid evaluating every IP at every grid point, each IP is counted once, at the strictest
    limits that it passes, and the counts are then summed cumulatively along the three axes. After
    the first step the cost depends only on the grid size.
    """
    metrics = {
        "event_rate": F.col("events"),
        "click_view_rate": F.expr("clicks div greatest(views, 1)"),
        "categories_rate": F.col("categories"),
    }
    limits_by_ip = (
        windows.groupBy("ip")
        .agg(
            *(
                _ceil_to_grid(F.max(metrics[name]), grid[name]).alias(name)
                for name in grid
            )
        )
        .join(labels.filter(F.col("is_bot").isNotNull()), "ip")
    )
    min_limits = create_literal_df(
        windows.sparkSession,
        [[axis.start for axis in grid.values()]],
        ", ".join(f"{name} int" for name in grid),
    )
    class_filters = {
        f"{split}_{class_name}": F.expr(f"{split_filter} and {label_filter}")
        for split, split_filter in _SPLITS.items()
        for class_name, label_filter in {
            "bots": "is_bot",
            "others": "not is_bot",
        }.items()
    }
    cell_counts = (
        limits_by_ip.unionByName(min_limits, allowMissingColumns=True)
        .groupBy(*grid)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in class_filters.items()
            )
        )
    )
    cell_counts = materialize(cell_counts, "limit-cells")
    totals = cell_counts.agg(
        *(F.sum(name).alias(name) for name in class_filters)
    ).first()

    unflagged_counts = cell_counts
    for name, axis in grid.items():
        unflagged_counts = (
            unflagged_counts.filter(F.col(name) <= axis[-1])
            .withColumn(
                name, F.explode(F.sequence(name, F.lit(axis[-1]), F.lit(axis.step)))
            )
            .groupBy(*grid)
            .agg(*(F.sum(count_col).alias(count_col) for count_col in class_filters))
        )

    def f1_score(split: str) -> Column:
        false_neg = F.col(f"{split}_bots")
        true_pos = totals[f"{split}_bots"] - false_neg
        false_pos = totals[f"{split}_others"] - F.col(f"{split}_others")
        return F.zeroifnull(
            F.try_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg)
        )

    scores = unflagged_counts.select(
        *grid, *(f1_score(split).alias(f"{split}_f1") for split in _SPLITS)
    )
    return scores.orderBy(*map(F.desc, ("train_f1", *grid))).limit(1)


def _ceil_to_grid(value: Column, axis: range) -> Column:
    """Round `value` up to the nearest limit on `axis`, capped at one step past the last limit."""
    steps = F.ceil((F.greatest(value, F.lit(axis.start)) - axis.start) / axis.step)
    return (axis.start + F.least(steps, F.lit(len(axis))) * axis.step).cast("int")
