"""Tests for streaming jobs with incremental input and recovery from a simulated crash."""

import random
import threading
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tablewarden.company import COMPANY, EMPLOYEES, SALARIES
from tablewarden.plans.appends import issued_ids_table_name
from tablewarden.plans.loading import quarantine_table_name
from tablewarden.queries import streams
from tablewarden.queries.loads import MERGED_SALARIES_SQL
from tablewarden.queries.workspace import create_working_copy
from tablewarden.sources.folder import InputFolder
from tablewarden.streaming import changes, control, requests
from tests import models
from tests.support import (
    to_multiset,
    get_physical_plan,
    read_input,
    collect_rows,
    run_sql,
)


@pytest.fixture
def stored(spark, awkward_dir):
    return create_working_copy(InputFolder(spark, awkward_dir), linked=COMPANY.names)


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    """Return a function that streams a shuffled table as three files, with a restart after the first.

    Deleting the checkpoint's commit log simulates the worst-case crash: the output is written
    but Spark has not recorded the commit, so it replays the same micro-batch.
    """

    def run_with_restart(table_name, start_query, checkpoint_root, session=spark):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
        source_dir = tmp_path / "inbox" / f"{table_name}.parquet"
        source_dir.mkdir(parents=True)
        for file_indices in ([0], [1, 2]):
            for commit_file in Path(urlparse(str(checkpoint_root)).path).glob(
                "**/commits/*"
            ):
                commit_file.unlink()
            for file_index in file_indices:
                pq.write_table(
                    table.take(shuffled_indices[file_index::3]),
                    source_dir / f"{file_index}.parquet",
                )
            start_query(
                InputFolder(session, source_dir.parent).stream(table_name, 1)
            ).awaitTermination()

    return run_with_restart


def responses(deliveries):
    return to_multiset(
        (request_id, *models.response(body)) for request_id, *_, body in deliveries
    )


def hourly_outcomes(deliveries):
    counts = Counter(
        (
            event_time.replace(minute=0, second=0, microsecond=0),
            models.get_request_error(body) or "ok",
        )
        for _, event_time, _, body in deliveries
    )
    return to_multiset((*key, count) for key, count in counts.items())


def assert_no_table_was_rewritten(before, after):
    assert all(
        set(before.paths(name)) <= set(after.paths(name)) for name in COMPANY.names
    )


def assert_valid_rows_have_consecutive_ids(folder, stored_rows):
    valid_department_ids = {
        None,
        *(row[0] for row in read_input(folder, "departments")),
    }
    valid_rows = [
        (row_id, first[:100], last[:100], department_id)
        for row_id, _, first, last, department_id in read_input(
            folder, "employee_inserts"
        )
        if models.fits_varchar(first, 100)
        and models.fits_varchar(last, 100)
        and department_id in valid_department_ids
    ]
    next_id = max((row[0] for row in read_input(folder, "employees")), default=0) + 1
    assert to_multiset((row[0], *row[2:]) for row in stored_rows) == to_multiset(
        valid_rows
    )
    assert sorted(row[1] for row in stored_rows) == list(
        range(next_id, next_id + len(valid_rows))
    )


@pytest.mark.parametrize("fixture", ["sample_dir", "empty_dir"])
def test_streaming_queries_match_reference_models(spark, request, fixture):
    folder = request.getfixturevalue(fixture)
    deliveries = read_input(folder, "calc_requests")
    assert to_multiset(streams.evaluate_stream(spark, folder)) == responses(deliveries)
    assert to_multiset(streams.evaluate_stream_once(spark, folder)) == responses(
        set(deliveries)
    )
    assert to_multiset(
        streams.request_outcomes_stream(spark, folder)
    ) == hourly_outcomes(deliveries)
    stored_rows = collect_rows(streams.employee_append_stream(spark, folder))
    assert_valid_rows_have_consecutive_ids(folder, stored_rows)


def test_writes_one_response_per_delivery_across_restart(
    spark, deliver, awkward_dir, tmp_path
):
    output_dir = str(tmp_path / "responses")
    checkpoint_dir = str(tmp_path / "checkpoint")
    deliver(
        "calc_requests",
        lambda df: requests.write_responses(df, output_dir, checkpoint_dir),
        checkpoint_dir,
    )
    expected = responses(read_input(awkward_dir, "calc_requests"))
    assert to_multiset(spark.read.parquet(output_dir).drop("response")) == expected


def test_deduplicates_requests_across_restart(spark, deliver, dataset, awkward_dir):
    deliver(
        "calc_requests",
        lambda df: requests.write_deduplicated_responses(dataset, df),
        dataset.root,
    )
    expected = responses(set(read_input(awkward_dir, "calc_requests")))
    assert (
        to_multiset(dataset.newest()[requests.RESPONSES].drop("response")) == expected
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_deduplication_aggregates_map_side_without_python_udfs_or_shuffling_bodies(
    spark, sample_dir
):
    plan = get_physical_plan(
        requests.build_deduplicated_responses(
            InputFolder(spark, sample_dir)["calc_requests"]
        )
    )
    downstream_plan, partial_agg, _ = plan.partition("partial_first")
    assert (
        partial_agg and "Exchange" in downstream_plan and "body" not in downstream_plan
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_late_rows_are_counted_by_event_hour_regardless_of_time_zone(
    spark, deliver, dataset, awkward_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    deliver(
        "calc_requests",
        lambda df: requests.count_outcomes(dataset, df),
        dataset.root,
        session,
    )
    expected = hourly_outcomes(read_input(awkward_dir, "calc_requests"))
    assert to_multiset(dataset.newest()[requests.HOURLY_OUTCOMES]) == expected


def test_each_incoming_row_is_accepted_or_quarantined_exactly_once(
    deliver, stored, awkward_dir
):
    deliver(
        "salary_inserts",
        lambda df: changes.validate_incoming_rows(stored, SALARIES, df),
        stored.root,
    )
    latest = stored.newest()
    valid_df = latest[changes.get_validated_table_name(SALARIES)]
    quarantined_df = latest[quarantine_table_name(SALARIES)]
    incoming_rows = read_input(awkward_dir, "salary_inserts")
    assert to_multiset(
        valid_df.select("row_id").union(quarantined_df.select("row_id"))
    ) == to_multiset(row[:1] for row in incoming_rows)
    assert set(collect_rows(quarantined_df.drop("violations"))) <= set(incoming_rows)


def test_ids_stay_consecutive_across_restarts(deliver, stored, awkward_dir):
    deliver(
        "employee_inserts",
        lambda df: changes.append_incoming_rows(stored, EMPLOYEES, df),
        stored.root,
    )
    latest = stored.newest()
    appended_df = latest[issued_ids_table_name(EMPLOYEES)].join(
        latest["employees"], "employee_id"
    )
    appended_rows = collect_rows(appended_df.select("row_id", *EMPLOYEES.columns))
    assert_valid_rows_have_consecutive_ids(awkward_dir, appended_rows)
    assert latest["employees"].count() == stored["employees"].count() + len(
        appended_rows
    )


def test_merged_salaries_do_not_depend_on_arrival_order(deliver, stored, awkward_dir):
    deliver(
        "salary_inserts",
        lambda df: changes.maintain_salary_ranges(stored, df),
        stored.root,
    )
    latest = stored.newest()
    _, expected_salaries = run_sql(awkward_dir, MERGED_SALARIES_SQL)
    _, expected_ranges = run_sql(awkward_dir, streams.RANGES_AFTER_MERGE_SQL)
    assert to_multiset(latest["salaries"]) == to_multiset(
        row[:2] for row in expected_salaries
    )
    assert to_multiset(
        latest[changes.SALARY_RANGES].drop("department_id")
    ) == to_multiset(expected_ranges)
    assert_no_table_was_rewritten(stored, latest)


def test_deletes_do_not_depend_on_arrival_order(deliver, stored, awkward_dir):
    deliver(
        "delete_requests", lambda df: changes.apply_deletes(stored, df), stored.root
    )
    latest = stored.newest()
    _, expected = run_sql(awkward_dir, streams.STAFF_AFTER_DELETES_SQL)
    assert to_multiset(
        latest["employees"].join(latest["salaries"], "employee_id", "left")
    ) == to_multiset(expected)
    assert_no_table_was_rewritten(stored, latest)


def test_stop_request_lets_current_batch_finish(spark, dataset, awkward_dir):
    stop_event = threading.Event()

    def process_batch(dataset, batch_df):
        stop_event.set()
        return dataset.change().append("seen", batch_df).commit()

    stream_df = InputFolder(spark, awkward_dir).stream("delete_requests")
    query = control.commit_each_batch(
        dataset, "copy", stream_df, process_batch, interval="1 hour"
    )
    control.run_until_stopped(query, stop_event)
    assert not query.isActive and query.exception() is None
    assert to_multiset(dataset.newest()["seen"]) == to_multiset(
        read_input(awkward_dir, "delete_requests")
    )
