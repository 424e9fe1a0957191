"""Check queries with no SQL equivalent against Python reference implementations or their error bounds."""

import json
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import pytest

from martloom.audits.fit import load_rejects, reject_causes
from martloom.audits.warehouse import stale_tenants
from martloom.jobs import trials
from martloom.plans import previews
from martloom.reports import estimates
from martloom.reports.activity import metadata_key_inventory
from martloom.reports.identity import partner_identity_groups
from martloom.reports.partners import partner_assurance_report
from tests.support import by_hand
from tests.support.rows import (
    as_dicts,
    assert_same_rows,
    run_sql_definition,
    read_rows,
    values,
)


def tenant_counts(rows) -> Counter:
    return Counter(row["schema_name"] for row in rows)


def test_partner_load_writes_valid_rows(spark, dataset):
    source_tenants = by_hand.owners(dataset, "partner")
    retained_rows = [
        row
        for row in read_rows(dataset, "wh_partner")
        if row["schema_name"] not in source_tenants
    ]
    valid_rows = [
        row
        for row, errors in by_hand.expected_mart_rows(dataset, "partner")
        if not errors
    ]
    assert_same_rows(trials.load_partner(spark, dataset), retained_rows + valid_rows)


def test_strict_partner_load_rejects_tenants_with_invalid_rows(spark, dataset):
    source_tenants = by_hand.owners(dataset, "partner")
    counts_before = tenant_counts(read_rows(dataset, "wh_partner"))
    mart_rows = list(by_hand.expected_mart_rows(dataset, "partner"))
    expected = []
    for tenant in sorted(source_tenants | set(counts_before)):
        rows = [
            (row, errors) for row, errors in mart_rows if row["schema_name"] == tenant
        ]
        invalid_ids = [row["partner_organization_id"] for row, errors in rows if errors]
        outcome = (
            "untouched"
            if tenant not in source_tenants
            else "refused" if invalid_ids else "loaded"
        )
        count_after = len(rows) if outcome == "loaded" else counts_before[tenant]
        min_id = min(invalid_ids, default=None)
        expected.append(
            (
                tenant,
                outcome,
                len(rows),
                len(invalid_ids),
                min_id,
                counts_before[tenant],
                count_after,
            )
        )
    report = trials.load_partner_strict(spark, dataset)
    assert values(report, *report.columns) == expected


def test_full_refresh_reports_loaded_and_rejected_row_counts(spark, dataset):
    expected = []
    for mart, id_column in by_hand.ID_COLUMNS.items():
        mart_rows = list(by_hand.expected_mart_rows(dataset, mart))
        source_counts = tenant_counts(read_rows(dataset, f"src_{mart}"))
        rejected_counts = tenant_counts(row for row, errors in mart_rows if errors)
        for tenant in by_hand.owners(dataset, mart):
            ids = [
                row[id_column]
                for row, errors in mart_rows
                if row["schema_name"] == tenant and not errors
            ]
            expected.append(
                (
                    mart,
                    tenant,
                    source_counts[tenant],
                    len(ids),
                    len(set(ids)),
                    rejected_counts[tenant],
                )
            )
    report = trials.full_refresh(spark, dataset)
    assert values(report, *report.columns) == sorted(expected)


def test_load_rejects_lists_every_invalid_value(spark, dataset):
    expected = Counter(
        (mart, row["schema_name"], row[id_column], column, reason)
        for mart, id_column in by_hand.ID_COLUMNS.items()
        for row, errors in by_hand.expected_mart_rows(dataset, mart)
        for column, reason in errors.items()
    )
    report = load_rejects(spark, dataset)
    assert values(report, *report.columns) == sorted(
        (*key, count) for key, count in expected.items()
    )


def test_reject_causes_trace_every_invalid_value_to_its_source(spark, dataset):
    expected = Counter(
        (row[column], reason)
        for mart in by_hand.ID_COLUMNS
        for row, errors in by_hand.expected_mart_rows(dataset, mart, as_stored=False)
        for column, reason in errors.items()
    )
    causes = as_dicts(reject_causes(spark, dataset))
    actual = Counter()
    source_rows = {
        (table, row.get("schema_name", "public"), row["id"]): row
        for table in {cause["table_name"] for cause in causes}
        for row in read_rows(dataset, f"src_{table}")
    }
    for cause in causes:
        row = source_rows[cause["table_name"], cause["schema_name"], cause["source_id"]]
        actual[row[cause["source_column"]], cause["reason"]] += cause["occurrences"]
        assert 1 <= cause["entities"] <= cause["occurrences"]
    assert actual == expected


def test_stale_tenants_are_those_that_a_load_would_change(spark, dataset):
    expected = []
    for mart in by_hand.ID_COLUMNS:
        valid_rows = [
            row
            for row, errors in by_hand.expected_mart_rows(dataset, mart)
            if not errors
        ]
        row_sets = [read_rows(dataset, f"wh_{mart}"), valid_rows]
        for tenant in by_hand.owners(dataset, mart):
            existing, incoming = (
                Counter(
                    frozenset(row.items())
                    for row in rows
                    if row["schema_name"] == tenant
                )
                for rows in row_sets
            )
            if existing or incoming:
                expected.append(
                    (
                        mart,
                        tenant,
                        existing.total(),
                        incoming.total(),
                        existing != incoming,
                    )
                )
    report = stale_tenants(spark, dataset)
    assert values(report, *report.columns) == sorted(expected)


@pytest.mark.parametrize(
    ("query", "mart", "column", "limit"),
    [
        (previews.partner_json_text, "partner", "hact_values", 500),
        (previews.intervention_json_text, "intervention", "metadata", None),
    ],
)
def test_json_is_normalized(spark, dataset, query, mart, column, limit):
    source_tenants = by_hand.owners(dataset, mart)
    expected = []
    for row in read_rows(dataset, f"src_{mart}"):
        text = by_hand.normalize_json(row[column])
        if text is None:
            state = "malformed"
        else:
            state = (
                "missing"
                if row[column] is None
                else "too_long" if text != text[:limit] else "ok"
            )
        if row["schema_name"] in source_tenants:
            expected.append(
                (row["schema_name"], row["id"], text, text and len(text), state)
            )
    report = query(spark, dataset)
    assert values(report, *report.columns) == sorted(expected)


def test_plain_text_is_encoded_as_json_string(spark, dataset):
    expected = [
        (
            row["schema_name"],
            row["intervention_id"],
            text := json.dumps(row["metadata"]),
            len(text),
        )
        for row in run_sql_definition(dataset, "source_interventions")
    ]
    report = previews.json_text_column_encode(spark, dataset)
    assert values(report, *report.columns) == sorted(expected)


def test_metadata_inventory_uses_last_value_of_duplicate_keys(spark, dataset):
    tenants_by_key_type = defaultdict(list)
    for row in run_sql_definition(dataset, "source_interventions"):
        for key, value in by_hand.json_members(row["metadata"]).items():
            tenants_by_key_type[key, by_hand.json_type(value)].append(
                row["schema_name"]
            )
    expected = [
        (*key_type, len(tenants), len(set(tenants)))
        for key_type, tenants in tenants_by_key_type.items()
    ]
    report = metadata_key_inventory(spark, dataset)
    assert values(report, *report.columns) == sorted(expected)


def test_assurance_report_accepts_only_unsigned_integers(spark, dataset):
    partners = run_sql_definition(dataset, "source_partners")
    visits = defaultdict(list)
    for row in partners:
        members = by_hand.json_members(row["hact_values"])
        visit_counts = [members.get("visits_planned"), members.get("visits_done")]
        if all(
            isinstance(n, by_hand.JsonNumber) and re.fullmatch(r"\d{1,9}", n)
            for n in visit_counts
        ):
            visits[row["schema_name"]].append([int(n) for n in visit_counts])
    expected = []
    for tenant, count in sorted(tenant_counts(partners).items()):
        totals = [
            sum(visit_counts[index] for visit_counts in visits[tenant])
            for index in (0, 1)
        ]
        shortfalls = [
            planned - done for planned, done in visits[tenant] if done < planned
        ]
        expected.append(
            (
                tenant,
                count,
                len(visits[tenant]),
                *totals,
                len(shortfalls),
                sum(shortfalls),
            )
        )
    report = partner_assurance_report(spark, dataset)
    assert values(report, *report.columns) == expected


def test_identity_groups_match_connected_components(spark, dataset):
    to_lower = str.maketrans(ascii_uppercase, ascii_lowercase)
    partners, first_partner_by_key, edges = [], {}, []
    for row in run_sql_definition(dataset, "source_partners"):
        partners.append(partner := (row["schema_name"], row["id"]))
        for column in ("vendor_number", "email"):
            if match_key := (row[column] or "").strip(" ").translate(to_lower):
                edges.append(
                    (
                        partner,
                        first_partner_by_key.setdefault((column, match_key), partner),
                    )
                )
    expected = [
        (
            *partner,
            *min(component),
            len(component),
            len({tenant for tenant, _ in component}),
        )
        for partner, component in by_hand.components(partners, edges).items()
    ]
    report = partner_identity_groups(spark, dataset)
    assert values(report, *report.columns) == sorted(expected)


def test_approx_distinct_focal_people_is_within_five_percent(spark, dataset):
    source_tenants = by_hand.owners(dataset, "intervention")
    people = defaultdict(list)
    for side, column in [("org", "user_id"), ("partner", "partnerstaffmember_id")]:
        for link in read_rows(dataset, f"src_{side}_focal"):
            if link["schema_name"] in source_tenants and link[column] is not None:
                person_key = (
                    link[column]
                    if side == "org"
                    else (link["schema_name"], link[column])
                )
                people[side, "tenant", link["schema_name"]].append(person_key)
                people[side, "all", None].append(person_key)
    report = as_dicts(estimates.approx_focal_people(spark, dataset))
    assert len(report) == len(people)
    for row in report:
        links = people[row["side"], row["scope"], row["schema_name"]]
        assert row["links"] == len(links)
        assert abs(row["people"] - len(set(links))) <= max(2, 0.05 * len(set(links)))


def test_lead_time_quantile_rank_error_is_within_one_percent(spark, dataset):
    lead_times = defaultdict(list)
    for row in run_sql_definition(dataset, "source_interventions"):
        signing_dates = [row["signed_by_org_date"], row["signed_by_partner_date"]]
        if row["submission_date"] and all(signing_dates):
            lead_times[row["schema_name"]].append(
                (max(signing_dates) - row["submission_date"]).days
            )
    report = as_dicts(estimates.approx_signing_lead_time(spark, dataset))
    assert len(report) == len(lead_times)
    for row in report:
        days = sorted(lead_times[row["schema_name"]])
        assert (row["interventions"], row["min_days"], row["max_days"]) == (
            len(days),
            days[0],
            days[-1],
        )
        for percentile in (50, 90, 99):
            ranks = [
                rank
                for rank, value in enumerate(days, start=1)
                if value == row[f"p{percentile}_days"]
            ]
            assert (
                min(abs(rank - percentile / 100 * len(days)) for rank in ranks)
                <= len(days) / 100 + 1
            )


def test_finds_all_heavy_hitter_references(spark, dataset):
    expected = []
    for reference in estimates.HEAVY_HITTER_REFERENCES:
        table, column = reference.split(".")
        counts = Counter(
            (
                (
                    "public"
                    if column in ("user_id", "signed_by_id")
                    else row["schema_name"]
                ),
                row[column],
            )
            for row in read_rows(dataset, f"src_{table}")
            if row[column] is not None
        )
        total = counts.total()
        expected += [
            (reference, *target, n, total)
            for target, n in counts.items()
            if n * 200 >= total
        ]
    report = estimates.approx_heavy_references(spark, dataset)
    assert values(report, *report.columns) == sorted(expected)
