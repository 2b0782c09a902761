"""Test wallet jobs against their reference SQL, if any, on sample, edge-case and empty tables."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future

import pytest

from tablesync.jobs import (
    audits,
    backfills,
    changes,
    control,
    estimates,
    loads,
    runs,
    streams,
    upkeep,
)
from tablesync.jobs.__main__ import all_jobs, main
from tablesync.session import started_concurrently
from tests.comparison import assert_matches_sql
from tests.helpers import TABLE_SETS
from tests.odd_tables import write_empty_tables

SQL_BY_JOB = {
    runs.run_mapped_loads: runs.MAPPED_RUN_SQL,
    runs.run_windowed_loads: runs.WINDOWED_RUN_SQL,
    runs.run_gated_loads: runs.GATED_RUN_SQL,
    runs.run_daily_sequence: runs.DAILY_SEQUENCE_SQL,
    runs.run_catch_up: runs.CATCH_UP_SQL,
    runs.run_plain_folders: runs.PLAIN_COLUMNS_SQL,
    runs.run_gated_sequence: runs.GATED_SEQUENCE_SQL,
    runs.run_gated_snapshots: runs.GATED_SNAPSHOTS_SQL,
    loads.full_load_overwrite: loads.ALL_TRANSFERS_SQL,
    loads.mapped_full_load: loads.MAPPED_ACCOUNTS_SQL,
    loads.window_load_rows: loads.TRANSFERS_IN_WINDOWS_SQL,
    loads.mapped_window_load: loads.TWO_MAPPED_WINDOWS_SQL,
    loads.rename_swap_load: loads.SWAPPED_NAMES_SQL,
    loads.wide_value_load: loads.NOTES_WITH_DIGESTS_SQL,
    loads.nested_full_load: loads.LIST_ELEMENTS_SQL,
    loads.mapping_change_append: loads.BOTH_MAPPINGS_SQL,
    loads.text_time_load: loads.DEVICE_TIMES_SQL,
    loads.transform_quarantine_load: loads.CLEANED_TRANSFERS_SQL,
    control.load_plan: control.PLAN_SQL,
    control.validate_control: control.CONTROL_FINDINGS_SQL,
    control.validate_field_map: control.MAPPING_FINDINGS_SQL,
    control.unmapped_column_audit: control.UNMAPPED_COLUMNS_SQL,
    control.advance_all_windows: control.ALL_WINDOWS_ADVANCED_SQL,
    control.refresh_gate_times: control.UPDATE_TIMES_SQL,
    control.load_backlog: control.BACKLOG_SQL,
    control.preview_rows: control.PREVIEWS_SQL,
    backfills.backfill_closed_windows: backfills.CLOSED_DAILY_WINDOWS_SQL,
    backfills.run_after_compaction: backfills.COMPACTED_WINDOWS_SQL,
    backfills.take_over_destination: backfills.CONTINUED_DESTINATION_SQL,
    backfills.backfill_half_open: backfills.HALF_OPEN_WINDOWS_SQL,
    backfills.local_day_load: backfills.LOCAL_DAYS_SQL,
    backfills.replace_window_rerun: backfills.RELOADED_DAYS_SQL,
    backfills.split_oversized_windows: backfills.TIME_SLICES_SQL,
    changes.last_modified_load: changes.MODIFIED_IN_MARCH_SQL,
    changes.lookback_load: changes.FIRST_SEEN_RUN_SQL,
    changes.high_water_mark_load: changes.WATERMARKS_BY_RUN_SQL,
    changes.full_to_window_cutover: changes.FULL_THEN_INCREMENTAL_SQL,
    changes.merge_changed_transfers: changes.MERGED_TRANSFERS_SQL,
    changes.upsert_accounts: changes.CURRENT_ACCOUNTS_SQL,
    changes.account_history: changes.VALIDITY_INTERVALS_SQL,
    upkeep.dedup_landed_rows: upkeep.DEDUPLICATED_TRANSFERS_SQL,
    upkeep.propagate_source_deletes: upkeep.RETENTION_SQL,
    upkeep.backfill_added_columns: upkeep.WIDENED_TRANSFERS_SQL,
    upkeep.rollback_loads: upkeep.ROWS_AFTER_ROLLBACK_SQL,
    upkeep.repair_destination: upkeep.REPAIRS_BY_DAY_SQL,
    audits.source_profile: audits.COLUMN_PROFILES_SQL,
    audits.load_report: audits.PAST_LOADS_SQL,
    audits.reconcile_keys: audits.KEY_ISSUES_SQL,
    audits.reconcile_daily_totals: audits.DAILY_TOTALS_SQL,
    audits.reconcile_checksums: audits.IDENTICAL_DAYS_SQL,
    audits.reconcile_columns: audits.VALUE_DIFFERENCES_SQL,
    audits.window_coverage_gaps: audits.LOAD_GAPS_SQL,
    audits.window_boundary_audit: audits.BOUNDARY_ROWS_SQL,
    audits.late_row_audit: audits.LATE_ROWS_SQL,
    audits.lookback_coverage: audits.LOOKBACK_GAINS_SQL,
    audits.orphan_check: audits.ORPHANS_SQL,
    streams.stream_mapped_append: streams.MAPPED_BY_DAY_SQL,
    streams.stream_dedup_append: streams.DISTINCT_EDITS_SQL,
    streams.stream_upsert_accounts: streams.ACCOUNTS_WITH_MARKERS_SQL,
    streams.stream_window_report: streams.CONTROL_TOTALS_SQL,
}


def name_of(job) -> str:
    return job.__name__


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since running one at a time leaves most cores idle."""
    tests = [
        item
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    ]
    cases = [item.callspec.params for item in tests]
    data_dirs = {
        table_set: request.getfixturevalue(f"{table_set}_dir")
        for table_set in TABLE_SETS
    }

    def compare(case: dict) -> None:
        job = case["job"]
        data_dir = data_dirs[case["tables"]]
        assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)

    with started_concurrently(spark, compare, cases, workers=4) as futures:
        yield {item.name: future for item, future in zip(tests, futures)}


@pytest.mark.parametrize("tables", TABLE_SETS)
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=name_of)
def test_job_matches_its_sql(request, comparisons, job, tables):
    comparisons[request.node.name].result()


@pytest.mark.parametrize(
    "job",
    [
        runs.run_mapped_loads,
        runs.run_catch_up,
        loads.window_load_rows,
        control.refresh_gate_times,
    ],
    ids=name_of,
)
def test_job_handles_empty_control_table(spark, tmp_path, job):
    write_empty_tables(tmp_path, configured=False)
    assert_matches_sql(job(spark, str(tmp_path)), SQL_BY_JOB[job], str(tmp_path))


def test_only_estimate_and_extract_statement_jobs_lack_reference_sql():
    jobs_without_sql = (
        set(all_jobs().values())
        - SQL_BY_JOB.keys()
        - {control.mysql_extract_statements}
    )
    assert {inspect.getmodule(job) for job in jobs_without_sql} == {estimates}


def test_cli_runs_job_by_name(spark, sample_dir, tmp_path):
    main(["load_plan", sample_dir, "--result", f"{tmp_path}/plan"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/plan"), control.PLAN_SQL, sample_dir
    )
