"""End-to-end tests for the CLI."""

import pytest

from martloom import cli
from martloom.plans.marts import AGREEMENT_MART
from martloom.sinks.warehouse import Warehouse
from tests.support.rows import (
    assert_same_rows,
    run_sql_definition,
    values,
    write_source,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_every_command_prints_help(capsys):
    groups = {"stream": cli.STREAMS, "trial": cli.TRIALS, "query": cli.QUERIES}
    commands = [[name] for name in cli.JOBS] + [
        [group, name] for group in groups for name in groups[group]
    ]
    for command in commands:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*command, "--help"])
        assert f"martloom {' '.join(command)}" in capsys.readouterr().out


def test_copies_warehouse_from_dump_then_loads_tenants(spark, tmp_path, awkward, run):
    target_args = ["--warehouse", tmp_path, "--marts", "agreement"]
    assert run("copy", "--origin", awkward, *target_args) == 0
    assert (
        run(
            "load",
            "--source",
            awkward,
            *target_args,
            "--tenants",
            "vorava",
            "007",
            "d'ormuth",
        )
        == 0
    )
    df = Warehouse(spark, tmp_path).read(AGREEMENT_MART)
    assert_same_rows(df, run_sql_definition(awkward, "reload_named_tenants"))


def test_exit_code_reports_failures_and_rejected_tenants(tmp_path, run, caplog):
    partners = [
        {"schema_name": "a", "id": 1},
        {"schema_name": "b", "id": 1, "city": "c" * 33},
    ]
    source = write_source(tmp_path, ["a", "b"], partner=partners)
    target_args = ["--warehouse", tmp_path / "w"]
    load_args = [
        "load",
        "--source",
        source,
        *target_args,
        "--marts",
        "partner",
        "--strict",
    ]
    assert run(*load_args) == cli.FAILED
    assert "has not been set up" in caplog.text
    assert run("setup", *target_args) == 0
    assert run(*load_args) == cli.TENANTS_REFUSED
    assert run(*load_args, "--tenants", "a") == 0


def test_stream_processes_available_data_and_exits(spark, tmp_path, awkward, run):
    assert (
        run("stream", "agreements", "--landing", awkward, "--warehouse", tmp_path) == 0
    )
    df = Warehouse(spark, tmp_path).read(AGREEMENT_MART)
    assert_same_rows(df, run_sql_definition(awkward, "fitting_agreements"))


def test_query_result_is_printed_or_saved(spark, tmp_path, awkward, run, capsys):
    query_args = ["query", "top-partners-by-cash", "--source", awkward, "--top", 1]
    assert run(*query_args) == 0
    assert "cash_share" in capsys.readouterr().out
    assert run(*query_args, "--save-to", tmp_path / "top") == 0
    assert set(values(spark.read.parquet(str(tmp_path / "top")), "cash_rank")) == {(1,)}
    assert run(*query_args, "--save-to", tmp_path / "top") == cli.FAILED


@pytest.mark.parametrize(
    "option", ["", "--output o --every 0", "--output o --every x", "--output o --odd"]
)
def test_invalid_options_are_rejected_before_spark_starts(option):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["sample", "--source", "anywhere", *option.split()])
