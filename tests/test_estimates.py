"""Tests that approximate aggregations stay within their stated error bounds."""

from collections import defaultdict

from chartloom.plans.shares import approx_label_reach, approx_stream_quantiles
from tests.compare import values
from tests.landing import chart_row, week


def test_label_reach_merges_weekly_sketches_without_double_counting(
    spark, landing, out
):
    large_label_rows = [
        chart_row(f"t{week_no * 5000 + rank}", rank, week_no, market, source=label)
        for week_no, label in enumerate(("Big", " BIG "))
        for market in ("aa", "bb")
        for rank in range(1, 10_001)
    ]
    incomplete_rows = [
        chart_row("t1", 1, 13, source=None),
        chart_row(None, 2, 13, source="No tracks"),
    ]
    landing.add("chart_rows", *large_label_rows, *incomplete_rows * 2)
    no_label, large_label = values(approx_label_reach(spark, landing.path, out))
    assert no_label == ("", week(13).replace(day=1), 1, 1, 1)
    assert large_label[:3] == ("big", week(0).replace(day=1), 2)
    assert (
        abs(large_label[3] / 15_000 - 1) < 0.03
        and abs(large_label[4] / 30_000 - 1) < 0.03
    )
    sketches_df = spark.read.parquet(str(out / "label_week_sketches"))
    assert max(map(len, values(sketches_df, "placements"))) < 17_000


def test_stream_quantiles_are_observed_values_within_rank_error(spark, landing):
    rows = [
        chart_row(
            None,
            rank,
            week_no,
            market,
            streams=(rank * 7919 + week_no * 104_729) % modulus - 5,
        )
        for market, modulus in (("aa", 100_000), ("bb", 20))
        for week_no in range(40)
        for rank in range(1, 201)
    ]
    landing.add(
        "chart_rows", *rows, *rows[:3000], chart_row("t", 1, market="cc", streams=None)
    )
    groups = defaultdict(list)
    for row in (row for row in rows if row["streams"] > 0):
        band = (
            "top10" if row["rank"] <= 10 else "top50" if row["rank"] <= 50 else "rest"
        )
        groups[row["market"], band].append(row["streams"])
        groups["*", band].append(row["streams"])
    results = values(approx_stream_quantiles(spark, landing.path))
    assert [row[:2] for row in results] == sorted(groups)
    for market, band, count, min_streams, max_streams, *quantiles in results:
        streams = groups[market, band]
        assert (count, min_streams, max_streams) == (
            len(streams),
            min(streams),
            max(streams),
        )
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            assert value in streams
            assert (
                sum(other < value for other in streams) <= (probability + 0.005) * count
            )
            assert (
                sum(other <= value for other in streams)
                >= (probability - 0.005) * count
            )
