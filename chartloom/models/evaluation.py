"""Exact ranking metrics that scale to any number of scored rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.operators.ordering import running_total


def compute_roc_auc(
    scored_df: DataFrame, *group_cols: str, **scores: Column
) -> DataFrame:
    """Compute the ROC AUC of each named score against the binary `label`, per group.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting as half. It is null if there are no such pairs. A cumulative count of the negatives
    below each distinct score avoids generating the pairs.
    """
    score_cols = alias_columns(
        **{name: score.cast("double") for name, score in scores.items()}
    )
    score_counts_df = (
        scored_df.select(*group_cols, "label", *score_cols)
        .unpivot([*group_cols, "label"], list(scores), "scorer", "score")
        .groupBy(*group_cols, "scorer", "score")
        .agg(*alias_columns(hits=F.sum("label"), misses=F.sum(1 - F.col("label"))))
    )
    cumulative_df = running_total(
        score_counts_df, (*group_cols, "scorer"), "score", "misses", "misses_so_far"
    )

    def auc_for(scorer: str) -> Column:
        def sum_for_scorer(value: Column) -> Column:
            return F.sum(F.when(F.col("scorer") == scorer, value.cast("double")))

        u_statistic = sum_for_scorer(
            F.col("hits") * (F.col("misses_so_far") - F.col("misses") / 2)
        )
        return F.try_divide(
            u_statistic, sum_for_scorer(F.col("hits")) * sum_for_scorer(F.col("misses"))
        ).alias(scorer)

    return cumulative_df.groupBy(*group_cols).agg(*map(auc_for, scores))
