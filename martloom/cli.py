"""Command-line interface with one subcommand per job, stream, trial run and query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from martloom.audits import catalog, checksums, fit, links, warehouse
from martloom.audits import extracts as extract_audits
from martloom.errors import MartloomError
from martloom.jobs import (
    export,
    incremental,
    load,
    maintenance,
    sample,
    snapshot,
    trials,
)
from martloom.jobs import extracts as extract_jobs
from martloom.plans import people, previews, scans, views
from martloom.plans.marts import MARTS
from martloom.plans.spec import Mart
from martloom.reports import activity, estimates, identity, partners, rating
from martloom.session import build_session
from martloom.streaming.extracts import (
    DeliveryMonitor,
    LastKnownStream,
    NewestRunStream,
)
from martloom.streaming.job import StreamJob
from martloom.streaming.marts import AgreementStream, InterventionFocalStream
from martloom.streaming.sync import WarehouseSync

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 200

# Exit codes. argparse exits with 2 on invalid arguments.
FAILED, TENANTS_REFUSED = 1, 3


def _index_by_command_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__.replace("_", "-"): function for function in functions}


JOBS = {
    "setup": load.set_up,
    "load": load.load_marts,
    "rebuild": load.rebuild,
    "upsert": incremental.upsert_edited,
    "refresh-lookups": incremental.refresh_lookups,
    "repair": maintenance.repair_duplicates,
    "purge": maintenance.purge_vanished_tenants,
    "copy": maintenance.copy_warehouse,
    "export": export.tenant_export,
    "snapshot": snapshot.take_snapshot,
    "sample": sample.closed_sample,
    "type-extracts": extract_jobs.extract_typed,
    "backfill": extract_jobs.agreement_backfill_as_of,
}

STREAMS = {
    "agreements": AgreementStream,
    "intervention-focal": InterventionFocalStream,
    "newest-run": NewestRunStream,
    "last-known": LastKnownStream,
    "deliveries": DeliveryMonitor,
    "edits": WarehouseSync,
}

TRIALS = _index_by_command_name(
    trials.init_warehouse,
    trials.full_refresh,
    trials.gated_refresh,
    trials.load_partner,
    trials.load_partner_strict,
    trials.load_agreement,
    trials.load_intervention,
    trials.reload_named_tenants,
    trials.declared_staff_mart,
    trials.agreement_incremental_upsert,
    trials.intervention_incremental_upsert,
    trials.agreement_lookup_refresh,
    trials.warehouse_duplicate_repair,
    trials.tenant_purge,
)

QUERIES = _index_by_command_name(
    views.view,
    views.intervention_with_partner,
    views.agreements_lacking_details,
    people.intervention_nested,
    people.intervention_contacts,
    scans.source_row_counts,
    previews.partner_json_text,
    previews.json_text_column_encode,
    catalog.tenant_preflight,
    catalog.intervention_layout_audit,
    fit.load_rejects,
    fit.reject_causes,
    fit.column_fit_profile,
    fit.cash_control_totals,
    links.reference_audit,
    links.focal_link_audit,
    links.fanout_forecast,
    links.intervention_outside_agreement,
    warehouse.refresh_dry_run,
    warehouse.warehouse_reconcile,
    warehouse.stale_tenants,
    checksums.entity_checksums,
    warehouse.agreement_change_set,
    extract_audits.extract_daily_diff,
    extract_audits.agreement_history,
    partners.partner_portfolio,
    partners.flagged_partner_exposure,
    partners.top_partners_by_cash,
    partners.partner_assurance_report,
    identity.partner_identity_groups,
    rating.partner_rating_estimate,
    activity.agreement_status_rollup,
    activity.running_interventions_by_month,
    activity.user_workload,
    activity.metadata_key_inventory,
    activity.collapse_fanout,
    estimates.approx_focal_people,
    estimates.approx_signing_lead_time,
    estimates.approx_heavy_references,
)


def _mart(name: str) -> Mart:
    if name not in MARTS:
        raise argparse.ArgumentTypeError(f"{name!r} is not one of {', '.join(MARTS)}")
    return MARTS[name]


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


# A command function's parameter becomes a CLI option if its name is listed here.
OPTIONS = {
    "source": {"help": "a folder of Parquet tables, dumps:<folder> or db:<connection>"},
    "warehouse": {"help": "a folder or db:<connection>"},
    "origin": {
        "help": "the warehouse to copy: a folder, a folder with a dump, or db:<connection>"
    },
    "extracts": {"help": "the folder that holds the daily extracts"},
    "landing": {"help": "the folder in which files arrive"},
    "output": {"help": "the folder to write to"},
    "rejects": {"help": "the folder for refused lines"},
    "mart": {"type": _mart, "help": f"one of {', '.join(MARTS)}"},
    "marts": {
        "type": _mart,
        "nargs": "+",
        "help": "default: partner agreement intervention",
    },
    "columns": {"nargs": "+", "help": "the columns or roles to show; default: all"},
    "tenants": {"nargs": "+", "help": "take only these tenants"},
    "strict": {
        "action": "store_true",
        "help": "a row that doesn't fit refuses its whole tenant",
    },
    "gated": {
        "action": "store_true",
        "help": "a tenant that lacks a joined table keeps its old rows",
    },
    "trust_empty_catalog": {
        "action": "store_true",
        "help": "purge even if the source lists no schema at all",
    },
    "run_id": {"help": "names this run's rejects; give a retry the same one"},
    "day": {"type": date.fromisoformat, "help": "YYYY-MM-DD"},
    "first_month": {"type": date.fromisoformat, "help": "any day in it, as YYYY-MM-DD"},
    "last_month": {"type": date.fromisoformat, "help": "any day in it, as YYYY-MM-DD"},
    "top": {"type": _positive, "help": "how many to list for each tenant"},
    "every": {"type": _positive, "help": "take one intervention in this many"},
    "files_per_batch": {"type": _positive, "help": "default: all that have arrived"},
}

# These parameters' defaults are meant for trial runs from Python, so the CLI requires explicit values.
ALWAYS_REQUIRED = {"output", "rejects", "day"}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="martloom", description="Multi-tenant warehouse loads on Spark."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    _add_commands(subparsers, JOBS)
    command_groups = {
        "stream": (STREAMS, "Keep a table current from files as they arrive."),
        "trial": (TRIALS, "Run a job on a throw-away copy of the warehouse."),
        "query": (QUERIES, "Run a view, audit or report."),
    }
    for name, (functions, summary) in command_groups.items():
        group_parser = subparsers.add_parser(name, help=summary, description=summary)
        _add_commands(
            group_parser.add_subparsers(metavar="name", required=True), functions
        )
    return parser


def _add_commands(subparsers, functions: Mapping[str, Callable]) -> None:
    required_options = (
        ALWAYS_REQUIRED | {"warehouse"} if functions is STREAMS else ALWAYS_REQUIRED
    )
    for name, function in functions.items():
        description = inspect.getdoc(function).replace("``", "")
        command_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command_parser.set_defaults(function=function, interval=None, save_to=None)
        signature = inspect.signature(function, eval_str=True)
        for parameter in signature.parameters.values():
            if parameter.name in OPTIONS:
                command_parser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty
                    or parameter.name in required_options,
                    default=argparse.SUPPRESS,
                    **OPTIONS[parameter.name],
                )
        if functions is STREAMS:
            command_parser.add_argument(
                "--interval", help="such as '5 minutes'; default: stop when caught up"
            )
        elif signature.return_annotation is DataFrame:
            command_parser.add_argument(
                "--save-to", help="write the whole result to this new Parquet folder"
            )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = vars(build_parser().parse_args(argv))
    function, interval, save_to = (
        options.pop(name) for name in ("function", "interval", "save_to")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("martloom").setLevel(logging.INFO)
    try:
        result = function(build_session(f"martloom {function.__name__}"), **options)
        _handle_result(result, interval, save_to)
    except (MartloomError, AnalysisException) as error:
        log.error("%s", error)
        return FAILED
    if (options.get("strict") or options.get("gated")) and not result.filter(
        "outcome != 'loaded'"
    ).isEmpty():
        return TENANTS_REFUSED
    return 0


def _handle_result(result: object, interval: str | None, save_to: str | None) -> None:
    if isinstance(result, StreamJob):
        result.start(interval).awaitTermination()
    elif save_to:
        result.write.parquet(save_to)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=60)
    elif result is not None:
        print(result)
