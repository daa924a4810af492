"""Each query against its reference SQL in DuckDB, over the same tables."""

from __future__ import annotations

import pytest

from cohortkit.plans import billing_audit, cohorts, contract_tables, contracts, latest_sheets, sheets
from cohortkit.streaming import jobs as streaming
from tests.conftest import assert_same_rows

PAIRS = {
    "cohort_cells": (cohorts.cohort_cells_job, cohorts.COHORT_CELLS_SQL),
    "office_cohort_cells": (cohorts.office_cohort_cells_job, cohorts.OFFICE_COHORT_CELLS_SQL),
    "cohort_age_list": (cohorts.cohort_age_list_job, cohorts.COHORT_AGE_LIST_SQL),
    "cohort_matrix": (cohorts.cohort_matrix_job, cohorts.COHORT_MATRIX_SQL),
    "contract_history": (contracts.contract_history_job, contracts.CONTRACT_HISTORY_SQL),
    "sheet_cells": (sheets.sheet_cells_job, sheets.SHEET_CELLS_SQL),
    "sheet_headers": (sheets.sheet_headers_job, sheets.SHEET_HEADERS_SQL),
    "sheet_problems": (sheets.sheet_problems_job, sheets.SHEET_PROBLEMS_SQL),
    "sheet_cohort_cells": (latest_sheets.sheet_cohort_cells_job, sheets.SHEET_COHORT_CELLS_SQL),
    "stream_portfolio_link_counts": (streaming.stream_portfolio_link_counts_job, billing_audit.LIVE_LINK_COUNTS_SQL),
    "suspect_quantities": (contracts.suspect_quantities_job, contracts.SUSPECT_QUANTITIES_SQL),
    "subscription_retention": (billing_audit.subscription_retention_job, billing_audit.SUBSCRIPTION_RETENTION_SQL),
    "current_setting_values": (billing_audit.current_setting_values_job, billing_audit.CURRENT_SETTING_VALUES_SQL),
    "sheet_export_versions": (sheets.sheet_export_versions_job, sheets.SHEET_EXPORT_VERSIONS_SQL),
    "status_text_profile": (sheets.status_text_profile_job, sheets.STATUS_TEXT_PROFILE_SQL),
    "quantity_parse_failures": (sheets.quantity_parse_failures_job, sheets.QUANTITY_PARSE_FAILURES_SQL),
    "cohort_value_retention": (cohorts.cohort_value_retention_job, cohorts.COHORT_VALUE_RETENTION_SQL),
    "cohort_contract_survival": (cohorts.cohort_contract_survival_job, cohorts.COHORT_CONTRACT_SURVIVAL_SQL),
    "contract_cohort_sizes": (cohorts.contract_cohort_sizes_job, cohorts.CONTRACT_COHORT_SIZES_SQL),
    "monthly_quantity_totals": (contracts.monthly_quantity_totals_job, contracts.MONTHLY_QUANTITY_TOTALS_SQL),
    "duplicate_contract_months": (contracts.duplicate_contract_months_job, contracts.DUPLICATE_CONTRACT_MONTHS_SQL),
    "contract_month_gaps": (contracts.contract_month_gaps_job, contracts.CONTRACT_MONTH_GAPS_SQL),
    "contract_quantity_movements": (contracts.contract_quantity_movements_job,
                                    contracts.CONTRACT_QUANTITY_MOVEMENTS_SQL),
    "top_contracts_by_quantity": (contracts.top_contracts_by_quantity_job, contracts.TOP_CONTRACTS_BY_QUANTITY_SQL),
    "cascade_delete_contracts": (contract_tables.cascade_delete_contracts_job, contracts.CASCADE_DELETE_CONTRACTS_SQL),
    "contract_integrity_violations": (contracts.contract_integrity_violations_job,
                                      contracts.CONTRACT_INTEGRITY_VIOLATIONS_SQL),
    **{n: (getattr(billing_audit, f"{n}_job"), getattr(billing_audit, f"{n.upper()}_SQL")) for n in (
        "accountant_cohort_sizes", "trial_conversion_by_month", "docs_adoption_lag", "configuration_flags",
        "settings_key_profile", "conflicting_settings", "orphan_references", "multi_subscription_organizations",
        "organization_billing_flags", "accountant_billing_conflicts")},
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, data_dir, folder, name):
    job, sql = PAIRS[name]
    root = f"{data_dir}/{folder}"
    assert_same_rows(job(spark, root), sql, root)
