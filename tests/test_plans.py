"""Tests for the physical plan properties needed to handle large and skewed inputs."""

import re
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.definitions import get_sql_definition
from chartloom.jobs import JOBS
from chartloom.operators.grouping import latest_per_key
from chartloom.operators.joins import lookup_join
from chartloom.session import run_concurrently
from chartloom.storage.workspace import materialize, resolve_output_folder
from tests.compare import values
from tests.faults import list_data_files, simulate_executor_loss, written_plans
from tests.landing import chart_row, week
from tests.options import CONFIGURED_JOBS


def plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def cluster_sized(spark):
    """Configure Spark to plan megabyte-scale inputs as it would terabytes on a cluster."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def test_lookup_join_splits_hot_key_when_lookup_is_aggregated(spark, cluster_sized):
    join_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("key")
    )
    fact_df = spark.range(90_000, numPartitions=12).select(
        join_key, F.sha1(F.hex("id")).alias("text")
    )
    lookup_df = spark.range(10_000).groupBy((F.col("id") % 5000).alias("key")).count()
    baseline_df = fact_df.join(lookup_df, "key", "left")
    joined_df = lookup_join(fact_df, lookup_df, "key")
    assert values(baseline_df) == values(joined_df)
    assert "skew=true" in plan(joined_df) and "skew=true" not in plan(baseline_df)


def test_plans_avoid_python_udfs_cross_joins_forced_broadcasts_and_single_partitions(
    spark, sample_root, cluster_sized
):
    jobs = {
        name: job for name, job in CONFIGURED_JOBS.items() if get_sql_definition(job)
    }
    smallest_sample = sample_root / "sf0.001"
    with written_plans() as write_plans:
        result_dfs = run_concurrently(
            spark, *(partial(job, spark, smallest_sample) for job in jobs.values())
        )
    result_plans = dict(zip(jobs, map(plan, result_dfs)))
    # This job returns global totals, which use a single partition after partial aggregation.
    result_plans["warehouse_load"] = result_plans["warehouse_load"].replace(
        "SinglePartition", ""
    )
    assert len(write_plans) > 50
    for name, plan_text in [*result_plans.items(), *zip(write_plans, write_plans)]:
        # Dynamic partition pruning leaves this placeholder, which broadcasts nothing by itself.
        plan_text = plan_text.replace("SubqueryAdaptiveBroadcast", "")
        violations = re.findall("Python|Cartesian|Broadcast|SinglePartition", plan_text)
        assert not violations, f"{violations}: {name}"


@pytest.mark.parametrize(
    "name", ["artist_stream_share", "search_preview", "audio_feature_rows"]
)
def test_response_bodies_are_parsed_once(spark, sample, name):
    df = JOBS[name](spark, sample)
    df.collect()
    assert plan(df).partition("== Initial Plan ==")[0].count("from_json(") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", plan(JOBS["release_age_mix"](spark, sample))
    )
    assert [re.sub(r"#\d+L?", "", columns) for columns in scans] == [
        "market,chart_date,rank,uri,streams",
        "seq,status,body",
    ]
    assert "EqualTo(status,200)" in plan(JOBS["audio_feature_rows"](spark, sample))


@pytest.mark.parametrize(
    "name", ["global_chart", "dataset_top_tracks", "search_run_audit"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan(JOBS[name](spark, sample)))


def test_week_scan_prunes_other_week_partitions(spark, landing, out):
    landing.add("chart_rows", *(chart_row("t1", 1, week_no) for week_no in range(3)))
    run_scan = partial(JOBS["chart_week_scan"], spark, landing.path, out, week(2))
    assert run_scan(weeks=0).isEmpty()
    for file in list_data_files(out / "chart_archive" / f"chart_date={week(0)}"):
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"not parquet")
    assert values(run_scan(weeks=2), "week_index", "chart_date") == [
        (0, week(2)),
        (1, week(1)),
    ]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_output_folder(SimpleNamespace(conf={}, sparkContext=stub_context), None)


def shuffled_rows(node) -> int:
    """Return the total number of shuffle records written under an executed plan node."""
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return shuffled_rows(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return shuffled_rows(node.plan())
    metric = node.metrics().get("shuffleRecordsWritten")
    children = (node.children().apply(i) for i in range(node.children().size()))
    return (metric.get().value() if metric.isDefined() else 0) + sum(
        map(shuffled_rows, children)
    )


@pytest.mark.parametrize("value", ["id", "hex(id)"])
@pytest.mark.parametrize("counted", [False, True])
def test_latest_per_key_shuffles_one_row_per_task_for_hot_key(spark, value, counted):
    df = spark.range(0, 60_000, 3, 4).selectExpr(
        "id % 3 AS key", "id AS seq", f"{value} AS v"
    )
    latest_df = latest_per_key(
        df, "key", "seq", **({"copies": F.count("*")} if counted else {})
    )
    assert [row.seq for row in latest_df.collect()] == [59_997]
    assert shuffled_rows(latest_df._jdf.queryExecution().executedPlan()) == 4


@pytest.mark.parametrize("name", ["search_dedup_stats", "recording_groups"])
def test_jobs_recover_from_executor_loss(spark, sample, name):
    result_df = JOBS[name](spark, sample)
    expected = values(result_df)
    simulate_executor_loss(spark)
    assert expected and values(result_df) == expected
