"""Tests for properties that only matter at scale: shuffles, partition sizes and resource cleanup."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pytest import approx

import linkrank
from linkrank.operators.power import PowerIteration, RankSpec
from linkrank.plans import layout, skew
from linkrank.plans.layout import LinkGraph, choose_num_partitions
from linkrank.plans.ordering import top_per_group, with_prefix_sum
from linkrank.plans.workspace import Workspace, get_checkpoint_dir
from linkrank.queries.catalog import QUERIES
from linkrank.session import clone_session
from linkrank.sources import files
from tests import brute_force
from tests.support import (
    IRREGULAR,
    collect_as_dict,
    edge_table,
    rows,
    vector,
    write_files,
)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_physical_operators(df) -> list[str]:
    """Return the operator names in the executed plan, excluding the subplans of cached relations."""
    stack = [df._jdf.queryExecution().executedPlan()]
    names = []
    while stack:
        node = stack.pop()
        names.append(node.getClass().getSimpleName())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return names


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in rows(df.groupBy(F.spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def test_each_iteration_shuffles_only_messages(spark):
    with Workspace(spark) as workspace:
        graph = LinkGraph(workspace, edge_table(spark, IRREGULAR))
        state = ranks = PowerIteration(graph, [RankSpec()]).advance(2).ranks
        for _ in range(3):
            ranks = graph.forward.deliver(ranks, state.select("id"), value="sum(value)")
        operators = get_physical_operators(ranks)
    assert (
        operators.count("ShuffleExchangeExec")
        == operators.count("InMemoryTableScanExec")
        == 3
    )
    assert not {"SortExec", "BroadcastExchangeExec", "FileSourceScanExec"} & set(
        operators
    )


def test_two_iterations_with_convergence_checks_scan_edges_twice(spark, monkeypatch):
    operators, checkpoint = [], Workspace.checkpoint

    def record_operators(workspace, df, **metrics):
        operators.extend(get_physical_operators(df))
        return checkpoint(workspace, df, **metrics)

    with Workspace(spark) as workspace:
        solver = PowerIteration(
            LinkGraph(workspace, edge_table(spark, IRREGULAR)), [RankSpec()]
        ).advance(2)
        monkeypatch.setattr(Workspace, "checkpoint", record_operators)
        assert solver.converge(1e-9, 2) == (2, False)
    assert (
        operators.count("ShuffleExchangeExec")
        == operators.count("InMemoryTableScanExec")
        == 2
    )


def test_standard_pagerank_shuffles_edges_once(spark, monkeypatch):
    plans = []
    for name in ("save", "cache"):

        def record_plan(workspace, df, _original=getattr(Workspace, name), **metrics):
            plans.append(get_executed_plan(df.select("*")))
            return _original(workspace, df, **metrics)

        monkeypatch.setattr(Workspace, name, record_plan)
    linkrank.pagerank(edge_table(spark, IRREGULAR), steps=1)
    assert [plan.count("Exchange") for plan in plans] == [0, 1]


def test_single_pass_operators_are_lazy(spark):
    edges = edge_table(spark, IRREGULAR).selectExpr("*", "1D AS weight")
    entries = vector(spark, {10: 1, 20: 3})
    spark.sparkContext.setJobGroup("lazy", "operators that must stay lazy")
    linkrank.transition_matrix(edges)
    linkrank.vector_matrix_product(entries, edges)
    normalized = linkrank.vector_normalize(
        entries.selectExpr("*", "id % 3 AS name"), ["name"]
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("lazy")
    assert skew.SHARD not in get_executed_plan(normalized)


def test_text_is_parsed_once(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", edges="1\t2\nbad\n")
    edges = linkrank.read_edges_tsv(spark, input_dir, str(tmp_path / "bad"))
    labeled_graph = linkrank.read_labeled_edges(
        spark, input_dir, str(tmp_path / "worse")
    )
    assert not any(
        file.endswith(".txt")
        for df in (edges, *labeled_graph)
        for file in df.inputFiles()
    )


def test_skew_join_spreads_identical_hot_key_rows_across_partitions(spark):
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    session = clone_session(spark, {**conf, "spark.sql.shuffle.partitions": "16"})
    facts = session.range(0, 2_000_000, numPartitions=32).selectExpr(
        "if(id % 100 = 0, id, 7) AS id"
    )
    joined = skew.lookup(facts, session.range(1000), ["id"], "left")
    assert max_partition_fraction(joined) < 0.5


def test_partition_count_scales_with_graph_size(spark):
    assert choose_num_partitions(spark, 0) == 2
    assert choose_num_partitions(spark, 10**12) >= 10**12 // 20_000_000


def test_prefix_sums_carry_across_range_partitions(spark):
    session = clone_session(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "7"},
    )
    df = session.range(100).selectExpr("id", "id % 2 AS side")
    totals = with_prefix_sum(df, "total", [F.desc("id")], "id", by=["side"])
    assert collect_as_dict(totals, "total") == {
        id: sum(range(id + 2, 100, 2)) for id in range(100)
    }


def test_top_per_group_applies_limit_before_shuffle(spark):
    plan = get_executed_plan(
        top_per_group(
            spark.range(99).selectExpr("id", "id % 3 AS site"), ["site"], ["id"], 3
        )
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


@pytest.mark.parametrize(
    "name",
    [
        "out_degrees",
        "dangling_vertices",
        "graph_summary",
        "degree_distribution",
        "uniform_ranks",
    ],
)
def test_structure_queries_prune_columns_and_stay_in_the_jvm(spark, data_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, str(data_dir / "sf0.001")))
    assert (
        plan.count("ReadSchema")
        == plan.count("ReadSchema: struct<src:bigint,dst:bigint>")
        > 0
    )
    assert not any(
        operator in plan for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_power_iteration_recovers_from_full_cache_eviction(spark):
    with Workspace(spark) as workspace:
        solver = PowerIteration(
            LinkGraph(workspace, edge_table(spark, IRREGULAR)), [RankSpec()]
        ).advance(2)
        cached_rdds = list(spark._jsc.getPersistentRDDs().values())
        assert cached_rdds
        for rdd in cached_rdds:
            rdd.unpersist(True)
        assert collect_as_dict(solver.advance(2).ranks) == approx(
            brute_force.pagerank(IRREGULAR, 4)
        )


def test_pagerank_cleans_up_intermediate_data_and_preserves_session_state(spark):
    def list_data_dirs() -> set[Path]:
        return {path.parent for path in Path(get_checkpoint_dir(spark)).rglob("part-*")}

    dirs_before = list_data_dirs()
    conf_before = spark.conf.getAll
    rdd_ids_before = set(spark._jsc.getPersistentRDDs())
    ranks = linkrank.pagerank(edge_table(spark, IRREGULAR), steps=3)
    assert [
        directory.name.split("-")[0] for directory in list_data_dirs() - dirs_before
    ] == ["result"]
    assert ranks.sparkSession is spark and spark.conf.getAll == conf_before
    assert set(spark._jsc.getPersistentRDDs()) <= rdd_ids_before


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_default_temp_dir_is_on_the_session_file_system(spark, tmp_path):
    temp_dir = files.create_session_temp_dir(
        clone_session(spark, {"hadoop.tmp.dir": str(tmp_path)})
    )
    assert [f"file:{path}" for path in tmp_path.iterdir()] == [temp_dir]


def test_graph_summary_partition_count_scales_with_edge_count(spark, monkeypatch):
    monkeypatch.setattr(layout, "MAX_TASK_ROWS", 100)
    summary = linkrank.graph_summary(
        spark.range(1700).selectExpr("id AS src", "id + 1 AS dst")
    )
    _, shuffle, upstream_plan = get_executed_plan(summary).partition(
        ", 51), REPARTITION_BY_NUM"
    )
    assert (
        shuffle
        and "Aggregate" not in upstream_plan
        and summary.first().distinct_edges == 1700
    )
