"""Check queries against hand-computed results for 100 seconds of synthetic events.

User a has three quotes and changes name while their lead is pending. User b has one quote before
and one after their contact arrives, and shares a's phone number. User c is deleted while their
lead is pending, and user z has no contact.
"""

import pytest

from leadline.plans.catalog import queries_by_name
from tests.logs import START_MS, contact, append_log_file, quote, record, rows
from tests.test_queries import run_comparisons_in_parallel


def at(seconds):
    return START_MS + 1000 * seconds


# Keyed by (log name, starting seq). Each log's records are numbered consecutively from that seq.
LOGS = {
    ("contact_details", 1): [
        contact(0, "a", "Ada", "555 0101"),
        contact(20, "a", "Bo", "555 0101"),
        contact(15, "b", "Cy", "555-0101", id="a") | {"sent_at": at(0)},
        contact(0, "c", "Di"),
        record(40, "c", None),
        contact(50, None),
    ],
    ("quotes_created", 11): [
        quote(1, "a", "r1", 2, "e1"),
        quote(5, "a", "r1", 2, "e1") | {"partition_no": 1},
        quote(55, "a", "r2", 3, "e1"),
        quote(10, "b", "r3", key="e2"),
        quote(30, "b", "r4", key="e3"),
        quote(2, "c", "r5", key="e4"),
        quote(45, "c", "r6", key="e5"),
        quote(60, "z", "r7", key="e6"),
        record(58, "e7", "{bad"),
        record(100, "e8", None),
    ],
    ("request_store_log", 31): [
        record(
            -15,
            "b",
            {"reference": "old", "deduplicatedNumber": 2, "scheduledAt": at(35)},
        ),
        record(
            -14, "b", {"deduplicatedNumber": 1, "scheduledAt": at(36)}, partition_no=1
        ),
        record(
            -49, "c", {"reference": "sent", "scheduledAt": at(-50), "forwarded": True}
        ),
        record(-9, "d", {"scheduledAt": at(41)}),
        record(-8, "d", None),
    ],
    ("contact_requests", 41): [
        record(-49, "c", {"userId": "c", "scheduledAt": at(-50)}),
        record(-48, "c", {"userId": "c", "scheduledAt": at(-50)}),
        record(-8, "e", {"userId": "e", "scheduledAt": at(-9)}),
    ],
    ("text_lines", 51): [
        record(0, "sender", "String a filter", sent_at=at(0)),
        record(1, "sender", "String a filter", sent_at=at(0)),
        record(2, None, "string"),
    ],
    ("word_store_log", 61): [
        record(-9, "string", None, stored_count=5),
        record(-8, "string", None, stored_count=7),
        record(-7, "string", None, stored_count=2, partition_no=1),
        record(-6, "absent", None, stored_count=3),
        record(-5, "erased", None),
    ],
}

# Maps each query name to (columns to compare, expected rows).
EXPECTED = {
    "dedup_first": (
        "seq repeats conflicts",
        [(11, 2, 1), *((n, 0, 0) for n in range(14, 19))],
    ),
    "delayed_release": (
        "interval_ms user_id released_at_ms deduplicated_number",
        [(1000, "a", at(52), 1), (1000, "b", at(81), 0), (1000, "c", at(53), 0)]
        + [
            (10_000, "a", at(60), 2),
            (10_000, "b", at(90), 0),
            (10_000, "c", at(60), 0),
        ],
    ),
    "ledger_updates": (
        "seq lead_seq deduplicated_number",
        [(11, 11, 0), (12, 11, 1), (13, 11, 2), (15, 15, 0), (16, 16, 0)],
    ),
    "missed_quotes": (
        "seq reason",
        [(14, "not_yet"), (17, "deleted"), (18, "unknown")],
    ),
    "lookup_join_sent_time": (
        "seq contact_seq",
        [(11, 1), (12, 1), (13, 2), (14, 3), (15, 3), (16, 4)],
    ),
    "replay_drift": (
        "*",
        [
            ("a", 11, 11, "other_contact"),
            ("b", 15, 14, "other_quote"),
            ("c", 16, None, "lost"),
        ],
    ),
    "stale_leads": (
        "user_id status held_name due_name",
        [("a", "changed", "Ada", "Bo"), ("c", "deleted", "Di", None)],
    ),
    "delay_sweep": (
        "*",
        [
            (10, 3, 0, 1, 2),
            (50, 3, 0, 1, 2),
            *((s, 0, 3, 0, 0) for s in (300, 3600, 86_400)),
        ],
    ),
    "lead_funnel_daily": (
        "records null_payloads malformed missed leads repeats",
        [(10, 1, 1, 3, 3, 2)],
    ),
    "partition_duplicate_leads": ("*", [("a", 1, 12, 11, 4000)]),
    "leads_per_person": (
        "group_id seq accounts deduplicated_number",
        [("a", 11, 2, 3), ("c", 16, 1, 0)],
    ),
    "contact_history": (
        "seq version_no valid_from_ms valid_to_ms",
        [
            (1, 1, at(0), at(20)),
            (2, 2, at(20), None),
            (3, 1, at(15), None),
            (4, 1, at(0), at(40)),
        ],
    ),
    "contact_id_conflicts": ("*", [("b", "a", "other_contact", 2)]),
    "top_repeat_users": (
        "user_id user_rank events offers share",
        [
            ("a", 1, 1, 7, 3 / 8),
            ("b", 2, 2, 2, 0.25),
            ("c", 3, 2, 2, 0.25),
            ("z", 4, 1, 1, 1 / 8),
        ],
    ),
    "strict_decode_stop": (
        "partition_no stop_seq records_read records_blocked",
        [(0, 19, 6, 3), (1, None, 1, 0)],
    ),
    "payload_quarantine": (
        "seq reason",
        [(6, "null_key"), (19, "not_object"), (20, "null_payload")],
    ),
    "payload_field_census": (
        "json_type records first_ms last_ms",
        [("number", 8, at(1), at(60)), *[("string", 8, at(1), at(60))] * 3],
    ),
    "request_store_restore": (
        "user_id reference scheduled_at_ms entries deduplicated_number forwarded",
        [("b", "old", at(35), 2, 4, False), ("c", "sent", at(-50), 1, 0, True)],
    ),
    "delivery_audit": (
        "user_id deliveries status",
        [("b", 0, "held"), ("b", 0, "held"), ("c", 2, "repeated"), ("e", 1, "unknown")],
    ),
    "delayed_leads_takeover": (
        "*",
        [("a", "r1", at(51), 1, False), ("b", "old", at(35), 5, True)],
    ),
    "count_by_value": (
        "seq pos running_count",
        [(51, 0, 1), (51, 2, 1), (52, 0, 2), (52, 2, 2), (53, 0, 3)],
    ),
    "first_seen_words": ("word seq pos", [("filter", 51, 2), ("string", 51, 0)]),
    "long_word_counts_takeover": (
        "*",
        [("absent", 3, 3), ("filter", 0, 2), ("string", 9, 12)],
    ),
    "state_lookup": (
        "*",
        [("absent", False, None), ("erased", False, None), ("string", True, 3)],
    ),
    "word_length_profile": ("*", [(1, 2, 1, 5, 2), (6, 5, 2, 0, 0)]),
    "word_counts_without_resends": ("*", [("filter", 2, 1), ("string", 3, 2)]),
}
QUOTES_ONLY_QUERIES = ("strict_decode_stop", "payload_field_census")


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for (log_name, start_seq), records in LOGS.items():
        sequenced_records = [
            row | {"seq": seq} for seq, row in enumerate(records, start_seq)
        ]
        append_log_file(data_dir / f"{log_name}.parquet", sequenced_records)

    def run_query(name):
        result_df = queries_by_name()[name](spark, str(data_dir))
        if name in QUOTES_ONLY_QUERIES:
            result_df = result_df.filter("log_name = 'quotes_created'")
        return rows(result_df, *EXPECTED[name][0].split())

    return run_comparisons_in_parallel(request, run_query)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(results, name):
    assert results[name].result() == EXPECTED[name][1]
