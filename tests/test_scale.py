"""Tests for query plan properties that matter when tables are too large for one machine."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.audits import fit, links, warehouse
from martloom.errors import ConfigurationError
from martloom.operators.fanout import Side, fan_out
from martloom.operators.frames import summarise
from martloom.operators.joins import skew_join, lookup
from martloom.plans import people, views
from martloom.plans.flatten import flatten_validated
from martloom.plans.marts import DAILY_MARTS
from martloom.reports import activity, estimates, identity, partners
from martloom.sinks import files, read_stored_rows
from martloom.sinks.warehouse import Warehouse
from martloom.sources import open_source
from martloom.sources.tables import AGREEMENT
from martloom.storage import scratch_folder
from tests.support.rows import make_df, values, write_source

ROW_COUNT = 300_000


@pytest.fixture
def explained(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(configure):
    """Simulate large tables by disabling auto-broadcast and lowering AQE partition sizes to kilobytes."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 48,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )


@pytest.fixture
def skewed(spark, as_if_large) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows have ``key`` 0."""
    df = spark.range(ROW_COUNT, numPartitions=24)
    return df.selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "sha2(string(id), 256) AS payload"
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partitions_df = df.select(
        F.spark_partition_id().alias("task"), F.hash(*df.columns).alias("row")
    )
    counts = [
        n
        for n, _ in values(
            summarise(partitions_df, ["task"], n="count(*)", some="max(row)"),
            "n",
            "some",
        )
    ]
    return max(counts) / sum(counts)


def test_lookup_distributes_hot_key_across_partitions(spark, skewed):
    assert (
        max_partition_fraction(
            lookup(skewed, spark.range(5000), "key", doubled="id * 2")
        )
        < 0.1
    )


def test_skew_join_splits_hot_key_when_joining_aggregate_on_same_key(skewed):
    assert (
        max_partition_fraction(
            skew_join(skewed, summarise(skewed, ["key"], n="count(*)"), ["key"])
        )
        < 0.1
    )


def test_identity_groups_distribute_skewed_email_without_aqe(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    rows = [
        {"schema_name": "a", "id": n, "email": str(n * bool(n % 3))}
        for n in range(3000)
    ]
    groups_df = identity.partner_identity_groups(
        spark, write_source(tmp_path, ["a"], partner=rows)
    )
    assert max_partition_fraction(groups_df) < 0.2


@pytest.mark.parametrize("linked", ["payload", "'the same link'"])
def test_fan_out_distributes_hot_key_across_partitions(spark, skewed, linked):
    side = Side(
        "people", skewed.selectExpr("key", f"{linked} AS person"), lambda df: df
    )
    assert (
        max_partition_fraction(fan_out(spark.range(5000).toDF("key"), [side], ["key"]))
        < 0.1
    )


def test_fan_out_distributes_key_with_many_links_on_both_sides(spark, as_if_large):
    link_dfs = {
        name: spark.range(700).selectExpr("0L AS key", f"id AS {name}")
        for name in ("one", "other")
    }
    sides = [Side(name, links_df, lambda df: df) for name, links_df in link_dfs.items()]
    assert (
        max_partition_fraction(fan_out(spark.range(5000).toDF("key"), sides, ["key"]))
        < 0.1
    )


def test_rebalance_for_write_distributes_large_tenant_across_partitions(
    skewed, monkeypatch
):
    monkeypatch.setattr(files, "SMALL_WRITE_BYTES", 32 * 1024)
    assert max_partition_fraction(files.rebalance_for_write(skewed, "key")) < 0.1


def test_scan_prunes_partitions_to_qualifying_tenants(spark, tmp_path, explained):
    write_source(tmp_path / "listed", ["a"])
    (tmp_path / "listed/src_catalog.parquet").rename(tmp_path / "src_catalog.parquet")
    df = make_df(
        spark, AGREEMENT, [{"schema_name": tenant, "id": 1} for tenant in "ab"]
    )
    df.write.parquet(str(tmp_path / "src_agreement.parquet"), partitionBy="schema_name")
    plan = explained(views.agreement_terms(spark, str(tmp_path)))
    assert re.search(r"PartitionFilters: .*schema_name#\d+ = a\)", plan)
    assert "Exchange" not in plan


def test_lookup_prunes_unused_columns(spark, awkward, explained):
    plan = explained(views.mart_agreement(spark, awkward))
    assert (
        "ReadSchema: struct<schema_name:string,id:bigint,partner_type:string,name:string>"
        in plan
    )


def test_fan_out_result_is_not_shuffled(spark, awkward, as_if_large, explained):
    plan = explained(views.mart_intervention(spark, awkward), "simple")
    last_stage, _, _ = plan.partition("Exchange")
    assert last_stage.count("Join") == 2


def test_profile_scans_agreements_once_for_values_and_once_for_all_ids(
    spark, awkward, explained
):
    assert (
        len(
            re.findall(
                r"Location: .*src_agreement",
                explained(fit.column_fit_profile(spark, awkward)),
            )
        )
        == 2
    )


def test_top_partners_applies_group_limit_before_shuffle(spark, awkward, explained):
    plan = explained(partners.top_partners_by_cash(spark, awkward), "simple")
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        views.mart_agreement,
        views.mart_intervention,
        people.intervention_contacts,
        fit.column_fit_profile,
        links.reference_audit,
        links.fanout_forecast,
        warehouse.warehouse_reconcile,
        partners.partner_portfolio,
        activity.running_interventions_by_month,
        estimates.approx_focal_people,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_forced_broadcast_cross_join_or_python_udf(
    spark, awkward, as_if_large, explained, query
):
    assert not re.search(
        "Broadcast|Cartesian|Python|SinglePartition", explained(query(spark, awkward))
    )


@pytest.mark.parametrize(
    "query", [partners.partner_assurance_report, activity.metadata_key_inventory]
)
def test_python_udf_receives_only_json_that_spark_cannot_parse(
    spark, awkward, as_if_large, explained, query
):
    plan = explained(query(spark, awkward), "simple")
    assert re.findall(r"Broadcast|Cartesian|Python|SinglePartition", plan) == ["Python"]
    assert re.search(r"EvalPython \[_members\(if \(+isnull\(members", plan)


def test_orphan_links_do_not_trigger_skew_handling(spark, explained):
    links_df = spark.range(3000).selectExpr("IF(id % 2 = 0, NULL, 99L) AS key", "id")
    sides = [
        Side(name, links_df.withColumnRenamed("id", name), lambda df: df)
        for name in ("one", "other")
    ]
    assert "Generate" not in explained(
        fan_out(spark.range(99).toDF("key"), sides, ["key"])
    )
    assert "Generate" in explained(
        fan_out(spark.range(100).toDF("key"), sides, ["key"])
    )


@pytest.mark.parametrize("mart", DAILY_MARTS, ids=lambda mart: mart.name)
def test_python_udfs_run_only_for_json_fields_in_a_single_pass(
    spark, awkward, explained, mart
):
    plan = explained(flatten_validated(mart, open_source(spark, awkward)), "simple")
    assert re.findall(r"\w*EvalPython", plan) == ["ArrowEvalPython"] * any(
        field.json for field in mart.fields
    )


@pytest.mark.parametrize("mart", DAILY_MARTS, ids=lambda mart: mart.name)
def test_validation_codegen_stays_below_jit_method_size_limit(
    spark, tmp_path, awkward, configure, explained, mart
):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    output_df = (
        Warehouse(spark, tmp_path)
        .create(mart)
        ._laid_out(read_stored_rows(spark, awkward, mart))
    )
    for df in (flatten_validated(mart, open_source(spark, awkward)), output_df):
        assert (
            max(
                map(
                    int,
                    re.findall(r"maxMethodCodeSize:(\d+)", explained(df, "codegen")),
                )
            )
            < 8000
        )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
