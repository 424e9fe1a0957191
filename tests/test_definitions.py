"""Check that every query expressible in SQL returns the same rows as its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from martloom.audits import catalog, fit, links, warehouse
from martloom.audits import extracts as extract_audits
from martloom.jobs import export, sample, trials
from martloom.jobs import extracts as extract_jobs
from martloom.plans import people, previews, scans, views
from martloom.reports import activity, partners
from martloom.streaming import extracts as extract_streams
from martloom.streaming import marts as mart_streams
from tests.support.rows import as_dicts, assert_same_rows, run_sql_definition

# Queries that have the same name as their SQL definition.
SAME_NAME_QUERIES = [
    scans.source_agreements,
    scans.source_users,
    scans.source_entities,
    scans.source_row_counts,
    views.mart_partner,
    views.mart_agreement,
    views.mart_intervention,
    views.intervention_with_partner,
    views.partner_directory,
    views.partner_flags,
    views.agreement_terms,
    views.agreement_partners,
    views.agreement_signers,
    views.agreement_managers,
    views.agreement_parties,
    views.agreements_lacking_details,
    views.intervention_terms,
    views.intervention_metadata,
    views.intervention_org_signatories,
    views.intervention_partner_signatories,
    views.intervention_org_focal_points,
    views.intervention_partner_focal_points,
    views.intervention_focal_pairs,
    views.intervention_emails,
    people.intervention_nested,
    people.intervention_contacts,
    previews.partner_stored_text,
    previews.partner_stored_amounts,
    previews.agreement_times_in_transit,
    previews.agreements_kept_by_load,
    previews.agreements_after_load,
    catalog.schema_sizes,
    catalog.qualifying_tenants,
    catalog.tenant_preflight,
    catalog.intervention_layout_audit,
    fit.column_fit_profile,
    fit.cash_control_totals,
    links.reference_audit,
    links.focal_link_audit,
    links.fanout_forecast,
    links.intervention_outside_agreement,
    warehouse.refresh_dry_run,
    warehouse.warehouse_reconcile,
    warehouse.agreement_change_set,
    extract_audits.extract_daily_diff,
    extract_audits.agreement_history,
    partners.partner_portfolio,
    partners.flagged_partner_exposure,
    partners.top_partners_by_cash,
    activity.agreement_status_rollup,
    activity.running_interventions_by_month,
    activity.user_workload,
    activity.collapse_fanout,
    trials.init_warehouse,
    trials.restored_partners,
    trials.reload_named_tenants,
    trials.tenant_purge,
    trials.declared_staff_mart,
    trials.agreement_incremental_upsert,
    trials.agreement_lookup_refresh,
    trials.warehouse_duplicate_repair,
    sample.closed_sample,
    extract_jobs.extract_typed,
    extract_jobs.agreement_backfill_as_of,
]

DEFINITIONS = {
    **{query: query.__name__ for query in SAME_NAME_QUERIES},
    trials.load_agreement: "agreements_after_load",
    trials.load_agreement_twice: "agreements_after_load",
    trials.append_agreements: "agreements_after_append",
    trials.load_intervention: "interventions_after_load",
    export.tenant_export: "restored_partners",
    mart_streams.stream_agreement_load: "fitting_agreements",
    mart_streams.stream_intervention_focal: "intervention_focal",
    extract_streams.stream_tenant_replace: "newest_run",
    extract_streams.stream_agreement_upsert: "last_known_agreements",
    extract_streams.stream_delivery_monitor: "extract_deliveries",
}


@pytest.fixture(scope="module")
def results(spark, request, datasets):
    """Yield a future for each selected case. Queries run concurrently to keep Spark busy on small datasets."""

    def run_query(query, dataset_dir: str) -> list[dict]:
        return as_dicts(query(spark, dataset_dir))

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        (params["query"], datasets[params["dataset"]]) for params in selected_params
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", DEFINITIONS, ids=lambda query: query.__name__)
def test_query_matches_sql_definition(results, query, dataset):
    expected = run_sql_definition(dataset, DEFINITIONS[query])
    assert expected, "the dataset gives this query nothing to do"
    assert_same_rows(results[query, dataset].result(), expected)
