"""Approximate distinct counts and quantiles using bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.measures import rank_band
from chartloom.functions.text import normalize_category
from chartloom.operators.archive import deduplicate_chart_rows, filter_track_rows
from chartloom.operators.shares import ROLLUP_MARKER

# 2**14 HyperLogLog buckets give a standard error of 0.8% using at most 16 KiB.
_LOG2_BUCKETS = 14

# The rank error of a quantile is at most 1/accuracy of the group's row count.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def weekly_label_sketches(chart_rows: DataFrame) -> DataFrame:
    """Build mergeable HLL sketches of tracks and placements (market, track) per label and week."""
    by_label_week = filter_track_rows(chart_rows).groupBy(
        normalize_category("source").alias("label"), "chart_date"
    )
    return by_label_week.agg(
        F.hll_sketch_agg("track_id", _LOG2_BUCKETS).alias("tracks"),
        F.hll_sketch_agg(F.xxhash64("market", "track_id"), _LOG2_BUCKETS).alias(
            "placements"
        ),
    )


def quarterly_label_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each label's distinct tracks and placements per quarter by merging weekly sketches."""

    def estimate_distinct(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(
            f"approx_{sketch_col}"
        )

    by_label_quarter = sketches.groupBy(
        "label", F.trunc("chart_date", "quarter").alias("quarter_start")
    )
    return by_label_quarter.agg(
        F.count("*").alias("weeks"),
        estimate_distinct("tracks"),
        estimate_distinct("placements"),
    )


def stream_quantiles(chart_rows: DataFrame) -> DataFrame:
    """Compute approximate stream quantiles by rank band, per market and across all markets ('*')."""
    agg_exprs = alias_columns(
        row_count=F.count("*"),
        min_streams=F.min("streams"),
        max_streams=F.max("streams"),
        quantiles=F.percentile_approx(
            "streams", list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ),
    )
    return (
        deduplicate_chart_rows(chart_rows.filter(F.col("streams") > 0), "streams")
        .withColumn("band", rank_band())
        .groupingSets([("market", "band"), ("band",)], "market", "band")
        .agg(*agg_exprs)
        .fillna(ROLLUP_MARKER, "market")
        .withColumns({name: F.col("quantiles")[i] for i, name in enumerate(_QUANTILES)})
        .drop("quantiles")
    )
