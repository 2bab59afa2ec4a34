"""Generate small synthetic logs with many ties, boundary timestamps, nulls, duplicates and hot keys."""

from __future__ import annotations

import random

from tests.support.logs import at, make_event, make_tombstone, make_upsert

DAY = 86_400
# Timestamps cluster on the queries' default cutoff days, within a microsecond of their interval thresholds.
DAYS = (0, 1, 7, 9, 13, 14, 20, 21, 22, 27)
OFFSET_SECONDS = (0, 0, 0, 1, 60, 300, 600, 1800, 3600, 5400)
JITTER_SECONDS = (0, 0, 0, 0.000001, -0.000001)

PRODUCTS = ["hot"] * 5 + [
    "7",
    "007",
    "a",
    "A",
    "null",
    "～",
    "\U0001f600",
    "rare",
    "late",
]
SESSIONS = ["long"] * 6 + [f"s{i}" for i in range(14)] + ["null"]
CUSTOMERS = ["bot"] * 4 + ["c1", "C1", " c1", "c2", "c3", "c4", "", None]
TAGS = [
    "red",
    "Red",
    " red",
    "oak",
    "sale",
    "slim",
    "",
    None,
    "café",
    "café",
    "～",
    "\U0001f600",
]
EVENT_TYPES = [
    *["lookup_product"] * 12,
    *[
        "\tLookup_Product\n",
        "\x00lookup_product",
        "looKup_product",
        "\xa0lookup_product",
        "lookup_products",
    ],
    *[
        "add_to_cart",
        "ADD_TO_CART ",
        "add_to_cart",
        "purchase",
        "purchaſe",
        "sıgn_İn",
        "search",
    ],
    *["", " \t", None],
]
CLIENT_TIMES = [
    *["2025-03-03T00:00:00Z"] * 6,
    *[
        "2025-03-10T01:02:03.4+18:00",
        "1900-01-01T00:00:00.000001+05:30",
        "2999-12-31T23:59:59.999999-00:00",
    ],
    *[
        "2025-02-29T00:00:00Z",
        "2024-02-29T00:00:00-18:01",
        "2025-03-03T24:00:00Z",
        "2025-03-03t00:00:00z",
    ],
    *[
        "2025-03-03T00:00:00",
        "2025-03-03T00:00:00Z\n",
        "2025-03-03T00:00:60Z",
        "2025-13-01T00:00:00Z",
    ],
    *["1899-12-31T23:59:59Z", "2025-03-03T00:00:00.1234567Z", "1740960000", "", None],
]
METADATA_TEMPLATES = [
    *["session_id=%(s)s;product_id=%(p)s"] * 8,
    '{"ctx": {"session_id": "%(s)s", "channel": "app"}, "product_id": %(p)s}',
    "PRODUCT_ID : %(p)s,\x0bSession_Id : %(s)s & Channel=mail",
    '{"product_id":" "} product_id=%(p)s',
    '{"product_id":"\x01","session_id":"\xa0"}',
    "product_id=%(p)s;ſession_id=%(s)s",
    "sku=%(p)s;SKU=1",
    " %(p)s\n",
    "",
    None,
]


def generate_edge_case_logs(
    seed: int, n_events: int = 700, n_changes: int = 220
) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def random_seconds() -> float:
        return (
            rng.choice(DAYS) * DAY
            + rng.choice(OFFSET_SECONDS)
            + rng.choice(JITTER_SECONDS)
        )

    def generate_positions(count: int) -> list[tuple[int, int, float]]:
        """Return (partition, offset, seconds), mostly in time order. Offsets have gaps and repeat across partitions."""
        last_offsets, positions = {0: 0, 1: 0, 5: 0}, []
        for seconds in sorted(random_seconds() for _ in range(count)):
            partition = rng.choice(list(last_offsets))
            last_offsets[partition] = max(
                last_offsets[partition] + rng.choice((1, 1, 1, 3)),
                max(last_offsets.values()),
            )
            positions.append(
                (
                    partition,
                    last_offsets[partition],
                    min(seconds, random_seconds()) if rng.random() < 0.1 else seconds,
                )
            )
        return positions

    def make_session_event(partition: int, offset: int, seconds: float) -> dict:
        if rng.random() < 0.02:
            return make_tombstone(
                offset, seconds, rng.choice(CUSTOMERS), log_partition=partition
            )
        if rng.random() < 0.15:
            return make_event(
                offset,
                seconds,
                "hot",
                log_partition=partition,
                customer_id="bot",
                record_key=None,
            )
        template = rng.choice(METADATA_TEMPLATES)
        customer = rng.choice(CUSTOMERS)
        return make_event(
            offset,
            seconds,
            log_partition=partition,
            record_key=customer,
            customer_id=customer,
            event_type=rng.choice(EVENT_TYPES),
            event_time=rng.choice(CLIENT_TIMES),
            metadata=template
            and template
            % {"s": rng.choice(SESSIONS), "p": rng.choice([*PRODUCTS, "ghost"])},
        )

    def make_product_change(partition: int, offset: int, seconds: float) -> dict:
        key = rng.choice([*PRODUCTS, "hot", "hot", "", None])
        if key == "late" and seconds < 14 * DAY:
            key = "hot"
        if rng.random() < 0.2:
            return make_tombstone(offset, seconds, key, log_partition=partition)
        tags = (
            None
            if rng.random() < 0.05
            else rng.choices(TAGS, k=rng.choice((0, 1, 3, 6, 30, 30)))
        )
        payload_id = rng.choice([key] * 5 + ["x", None])
        return make_upsert(
            offset, seconds, tags, key, log_partition=partition, product_id=payload_id
        )

    def simulate_redelivery(rows: list[dict]) -> list[dict]:
        with_duplicates = (
            rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * 20
        )
        return rng.sample(with_duplicates, len(with_duplicates))

    session_events = [
        make_session_event(*position) for position in generate_positions(n_events)
    ]
    end_offsets = [
        row["log_offset"] + step for row in session_events[-3:] for step in (0, 1, 2)
    ]
    commits = [
        {
            "commit_id": commit_id,
            "consumer_group": rng.choice(
                ["keyed-router", "tagger", "plain-router", "audit", "export"]
            ),
            "log_partition": rng.choice([0, 1, 5, 9]),
            "next_offset": rng.choice(
                [None, -1, 0, 1, *end_offsets, *rng.sample(range(max(end_offsets)), 6)]
            ),
            "commit_ts": at(random_seconds()),
        }
        for commit_id in rng.sample(range(100), 30)
    ]
    return {
        "session_events": simulate_redelivery(session_events),
        "product_changes": simulate_redelivery(
            [
                make_product_change(*position)
                for position in generate_positions(n_changes)
            ]
        ),
        "offset_commits": commits,
    }
