"""Test report edge cases on small logs against hand-computed results."""

from datetime import date

import pytest

from tagtrail.plans.index import QUERIES
from tests.support.awkward import DAY
from tests.support.logs import (
    InputDataset,
    at,
    make_event,
    collect_sorted_rows,
    make_tombstone,
    make_upsert,
)

MICROSECOND = 0.000001
WEEK = 7 * DAY


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, events=(), changes=(), commits=(), **options):
        dataset = InputDataset.write(
            tmp_path,
            session_events=events,
            product_changes=changes,
            offset_commits=commits,
        )
        return collect_sorted_rows(QUERIES[name](spark, dataset.path, **options))

    return run_report


def make_session_event(session_id, offset, seconds, event_type="lookup_product"):
    return make_event(
        offset,
        seconds,
        metadata=f"session_id={session_id};product_id=p",
        event_type=event_type,
    )


def test_consumer_lag_handles_log_boundaries_offset_gaps_and_rewinds(report):
    committed_offsets = [
        ("done", 15),
        ("past", 16),
        ("early", 9),
        ("expired", None),
        ("rewound", 15),
        ("rewound", 11),
    ]
    commits = [
        dict(
            commit_id=i,
            consumer_group=group,
            log_partition=0,
            next_offset=offset,
            commit_ts=at(-i),
        )
        for i, (group, offset) in enumerate(committed_offsets)
    ]
    events = [
        make_event(10, 1),
        make_event(12, 9),
        make_event(12, 9),
        make_tombstone(14, 5),
    ]
    assert report("consumer_lag", events, commits=commits) == [
        ("done", 0, 15, "ok", 15, 0, None),
        ("early", 0, 9, "out_of_range", 10, 3, at(1)),
        ("expired", 0, None, "none", 10, 3, at(1)),
        ("past", 0, 16, "out_of_range", 10, 3, at(1)),
        ("rewound", 0, 11, "ok", 11, 2, at(5)),
    ]


def test_record_is_late_only_beyond_sixty_seconds(report):
    events = [
        make_event(3, 100),
        make_event(4, 40),
        make_event(7, 39.9985),
        make_event(7, 39.9985),
        make_tombstone(9, 100),
    ]
    assert report("audit_log_offsets", events) == [(0, 4, 1, 3, 9, 2, 3, 1, 60_001)]


def test_lookups_near_changes_use_inclusive_five_minute_window_around_effective_time(
    report,
):
    events = [
        make_event(offset, seconds)
        for offset, seconds in enumerate(
            [700 - MICROSECOND, 700, 1_000, 1_300, 1_300 + MICROSECOND]
        )
    ]
    changes = [make_upsert(1, 1_000, []), make_tombstone(2, 0)]
    assert report("racing_lookups", events, changes) == [
        (0, 1, "p", 0, 2, True),
        (0, 2, "p", 2, 0, True),
        (0, 3, "p", 2, 0, True),
    ]


PRODUCT_LIFECYCLE = {
    "changes": [make_upsert(1, 10, None), make_tombstone(2, DAY)],
    "events": [
        *[make_event(1, 10 - MICROSECOND)] * 3,
        make_event(2, 10),
        make_event(3, DAY - MICROSECOND),
        make_event(4, DAY),
        make_event(5, 0, "P"),
        make_event(6, 0, metadata="sku=p"),
        make_event(7, 0, event_type=None),
        make_tombstone(8, DAY),
    ],
}


def test_unmatched_lookups_include_reason(report):
    assert report("unmatched_lookups", **PRODUCT_LIFECYCLE) == [
        (0, 1, at(10 - MICROSECOND), "p", "not_yet_published"),
        (0, 4, at(DAY), "p", "deleted"),
        (0, 5, at(0), "P", "unknown_product"),
        (0, 6, at(0), None, "no_product_id"),
    ]


def test_daily_reconciliation_counts_each_row_once(report):
    assert report("enrichment_daily_ledger", **PRODUCT_LIFECYCLE) == [
        (date(2025, 3, 3), 8, 2, 0, 1, 1, 2, 2),
        (date(2025, 3, 4), 2, 0, 1, 0, 0, 1, 0),
    ]


def test_catalog_diff_applies_changes_at_snapshot_times_and_ignores_reverted_changes(
    report,
):
    changes = [
        make_upsert(1, WEEK, ["b", "a"], "same"),
        make_tombstone(2, 2 * WEEK, "same"),
        make_upsert(3, 2 * WEEK, ["a", None, "b", "a"], "same"),
        make_upsert(4, WEEK, ["a"], "gone"),
        make_tombstone(5, 3 * WEEK, "gone"),
        make_upsert(6, WEEK + MICROSECOND, None, "new"),
        make_upsert(7, 3 * WEEK + MICROSECOND, ["a"], "later"),
        make_upsert(8, 0, ["a", "b"]),
        make_upsert(9, 3 * WEEK, ["c", "b", "A"]),
    ]
    assert report("catalog_diff", changes=changes) == [
        ("gone", "removed", [], ["a"]),
        ("new", "added", [], []),
        ("p", "retagged", ["A", "c"], ["a"]),
    ]


def test_validation_reports_all_issues_per_change(report):
    changes = [
        make_tombstone(1, 5),
        make_upsert(2, 5, []),
        *[make_upsert(3, 5 - MICROSECOND, [None], product_id="P", log_partition=1)] * 2,
        make_tombstone(4, 5, log_partition=1),
        make_tombstone(5, 5, None),
    ]
    assert [
        row[1:3] for row in report("validate_product_changes", changes=changes)
    ] == [
        (1, "idle_delete"),
        (5, "null_key"),
        *[
            (3, issue)
            for issue in ("back_dated", "key_mismatch", "moved_partition", "null_field")
        ],
    ]


def test_rate_window_excludes_lookup_exactly_one_minute_earlier(report):
    events = [
        make_event(0, 0, "q", customer_id="person"),
        make_event(1, MICROSECOND, customer_id="robot"),
        make_event(2, 60, customer_id=""),
    ]
    events += [
        make_event(10 + i, 60, customer_id=("person", "robot")[i % 2])
        for i in range(58)
    ]
    assert report("flag_automated_customers", events + events[3:9]) == [
        ("person", 30, 2, 29, at(60), False),
        ("robot", 30, 1, 30, at(60), True),
    ]


def test_trending_tags_require_growth_and_treat_empty_weeks_as_zero(report):
    changes = [
        make_upsert(1, 0, ["steady", "both"]),
        make_upsert(2, 0, ["both", "b", "b", "B"], "q"),
    ]
    events = [
        make_event(1, WEEK - MICROSECOND),
        make_event(2, WEEK),
        make_event(3, WEEK, "q"),
        make_event(4, 3 * WEEK),
    ]
    assert report("trending_tags", events, changes) == [
        (date(2025, 3, 10), 1, "B", 1, 0, 11 / 10),
        (date(2025, 3, 10), 2, "b", 1, 0, 11 / 10),
        (date(2025, 3, 10), 3, "both", 2, 1, 12 / 11),
        (date(2025, 3, 24), 1, "both", 1, 0, 11 / 10),
        (date(2025, 3, 24), 2, "steady", 1, 0, 11 / 10),
    ]


def test_funnel_requires_ordered_steps_but_allows_timestamp_ties(report):
    step_times = {
        "at once": (5, 5, 5),
        "cart first": (5, 5 - MICROSECOND, 9),
        "bought first": (5, 7, 6),
        "late": (5, 6, DAY),
    }
    events = [
        make_session_event(session.replace(" ", "-"), 3 * i + step, seconds, event_type)
        for i, (session, times) in enumerate(step_times.items())
        for step, (seconds, event_type) in enumerate(
            zip(times, ("lookup_product", "add_to_cart", "purchase"))
        )
    ]
    changes = [
        make_upsert(1, 0, ["a", "a"]),
        make_upsert(2, 6, ["seen only on a second look"]),
    ]
    assert report(
        "tag_conversion_funnel", [*events, make_session_event("late", 99, 6)], changes
    ) == [("a", 4, 3, 2, 0.5)]


def test_enrichment_audit_counts_missing_extra_and_mistagged_late_lookups(report):
    changes = [
        make_upsert(1, 0, ["a"]),
        make_upsert(2, 0, [], "gone"),
        make_upsert(3, 0, [], "same"),
    ]
    changes += [
        make_upsert(4, 20, ["b"]),
        make_tombstone(5, 20, "gone"),
        make_upsert(6, 20, [], "new"),
    ]
    late_events = [
        make_event(2 + i, 10, product)
        for i, product in enumerate(["p", "p", "gone", "new", "same"])
    ]
    assert report(
        "audit_live_enrichment", [make_event(1, DAY), *late_events], changes
    ) == [(date(2025, 3, 3), 1, 1, 2)]
