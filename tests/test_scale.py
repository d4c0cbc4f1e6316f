"""Tests for physical plan and shared directory properties that matter on a cluster."""

import re
from unittest import mock

import pytest

from tests import made_up
from tests.support import assert_same_rows, sample
from wickline import archive, plans, runtime
from wickline.models import serving
from wickline.operators import ladder
from wickline.operators.features import read_features
from wickline.sources.payloads import parse_payloads, explode_ticks
from wickline.sources.tables import CANDLE_FEED, CHART_PAYLOADS, PREDICTION_RECORDS


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange$", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        plans.candles_multi_timeframe,
        plans.tick_feed_health,
        plans.feature_table,
        plans.multi_timeframe_features,
    ],
)
def test_unsplit_series_are_shuffled_once(spark, plan_of, query):
    assert count_shuffles(plan_of(query(spark, sample("sf0.001")))) == 1


def test_serving_models_are_fitted_without_extra_shuffle(
    spark, plan_of, limit, tmp_path
):
    feed = made_up.bars("A", made_up.random_walk(300, 1)) + made_up.bars(
        "short", made_up.random_walk(70, 2), 1000
    )
    features = read_features(
        spark,
        made_up.write_source_rows(
            tmp_path, CANDLE_FEED, feed + made_up.bars("flat", [1] * 99, 2000)
        ),
    )
    models_df = serving.fit_models(features)
    assert count_shuffles(plan_of(models_df)) == 1
    assert sorted(
        models_df.where("coefficients IS NULL").select("symbol", "n_train").collect()
    ) == [
        ("flat", 49),
        ("short", 20),
    ]
    task_local_scores = serving.score(features, models_df.dropna()).toArrow()
    limit(runtime.LOGISTIC_ROWS, 100)
    assert_same_rows(
        serving.score(features, serving.fit_models(features).dropna()),
        task_local_scores,
        tolerance=1e-7,
    )


def test_feature_table_runs_in_jvm_and_prunes_unused_columns(spark, plan_of):
    plan = plan_of(plans.feature_table(spark, sample("sf0.001")))
    assert not re.search("Python|Arrow|received_at|num_trades", plan)


def test_responses_are_parsed_once_and_not_shuffled(spark, plan_of, tmp_path):
    for core in range(spark.sparkContext.defaultParallelism):
        made_up.write_source_rows(
            tmp_path, PREDICTION_RECORDS, [made_up.make_record(core, "A", core)]
        )
    ticks_df = explode_ticks(
        parse_payloads(CHART_PAYLOADS.read(spark, sample("sf0.001"))), "payload_id"
    )
    for df in (ticks_df, plans.record_consistency(spark, str(tmp_path))):
        plan = plan_of(df)
        assert (plan.count('{"items":['), count_shuffles(plan)) == (1, 0)


def test_saved_responses_are_read_in_one_pass(spark, plan_of, tmp_path):
    for name in ("A_2", "A_30", "B_365"):
        (tmp_path / f"{name}.json").write_text("{}")
    spark.sparkContext.setJobGroup("saved responses", "saved responses")
    runs_df = ladder.read_latest_runs(spark, str(tmp_path), loose_files=True)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("saved responses")
    assert len(re.findall(r"^\(\d+\) Scan text", plan_of(runs_df), re.MULTILINE)) == 1
    result_df = runs_df.selectExpr(
        "symbol", "_days_2.body", "_days_7.body", "requested_minutes", "min_required"
    )
    assert sorted(result_df.collect()) == [
        ("A", "{}", None, 15, 400),
        ("B", None, None, 15, 400),
    ]


def test_input_with_few_files_is_repartitioned_before_parsing(spark, plan_of):
    df = plans.record_consistency(spark, sample("sf0.001"))
    plan = plan_of(df)
    assert (plan.count('{"items":['), count_shuffles(plan)) == (1, 1)
    assert plan.index(") Exchange") < plan.index('{"items":[')
    assert (
        df.selectExpr("spark_partition_id()").distinct().count()
        == spark.sparkContext.defaultParallelism
    )


def test_lookback_filter_is_pushed_down(spark, plan_of):
    plan = plan_of(archive.candle_counts_approx(spark, sample("sf0.001")))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts.*LessThan\(ts", plan)


def test_latest_run_cutoff_filter_is_pushed_down(spark, plan_of):
    plan = plan_of(plans.history_choice(spark, sample("sf0.001")))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(run_at", plan)
    assert count_shuffles(plan) == 1


def test_join_broadcasts_only_below_size_threshold(spark, plan_of, limit):
    skewed_df = spark.range(1000).selectExpr("id", "IF(id < 900, 0, id) AS key")
    lookup = runtime.checkpoint_with_metrics(
        spark.range(10).selectExpr("id AS key", "array(repeat('x', 1000)) AS texts")
    )
    assert 10_000 < lookup.size_bytes < 11_000
    assert "BroadcastHashJoin" in plan_of(
        runtime.size_aware_join(skewed_df, lookup, ["key"], "inner", ["id"])
    )
    limit(runtime.BROADCAST_BYTES, 10_000)
    salted_df = runtime.size_aware_join(skewed_df, lookup, ["key"], "inner", ["id"])
    assert "Broadcast" not in plan_of(salted_df)
    assert salted_df.count() == 900


@pytest.mark.parametrize(
    "value",
    ["binary(text)", "map(text, 1)", "map(1, array(text))", "struct(binary(text))"],
)
def test_size_estimate_counts_variable_length_values_in_full(spark, value):
    df = (
        spark.range(10)
        .selectExpr("repeat('x', 1000) AS text")
        .selectExpr(f"{value} AS value")
    )
    assert 10_000 < runtime.checkpoint_with_metrics(df).size_bytes < 11_000


def test_task_count_scales_with_input_size(spark):
    assert runtime.get_task_count(spark, 10) == spark.sparkContext.defaultParallelism
    assert runtime.get_task_count(spark, 10**10) == 20_000


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = mock.Mock(
        conf={}, sparkContext=mock.Mock(master=master, getCheckpointDir=lambda: None)
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert runtime.resolve_output_dir(session, None).startswith(
        "hdfs:///shared/wickline-"
    )
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")
