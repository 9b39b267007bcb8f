"""Synthetic logs with a high density of edge cases.

One hot key accounts for a third of each log. Timestamps are coarse-grained, so ties and gaps of
exactly 50 seconds or 24 hours are common, and sequence numbers are not in timestamp order. All
malformed payloads, names and telephone numbers are fictitious.
"""

import random

from tests.logs import record

DAY_SECONDS = 86_400
LIVE_DAYS = (0, 1, 2, 6.999, 7, 14.4995, 14.5, 15.5, 21)

MALFORMED_PAYLOADS = [
    "",
    " ",
    "{",
    '{"userId":"u1"',
    '[{"userId":"u1"}]',
    "null",
    "7",
    "no json",
]
INVALID_NUMBERS = ["several", "", 2**31, str(-(2**31) - 1)]
NAMES = ["Ada", "Ada", "Bo", " Bo", "", None, 'Zoë "Z" \\ \n\t😀', "Тин"]
TELEPHONES = [
    None,
    "",
    "0",
    "0000000",
    "123456",
    *(f"+999 55501{n:02}" for n in range(12)),
]
TOKENS = [
    *(
        "stream",
        "STREAM",
        "filter",
        "string",
        "window",
        "snake_case",
        "1234567",
        "short",
        "a",
    ),
    *(
        "Größenordnung",
        "wouldn't",
        "İstanbul",
        "Kelvins",
        "日本語",
        "😀",
        "--",
        '"quoted"',
    ),
]


def generate_edge_case_logs(seed=7):
    """Generate the records for all six logs, keyed by log name."""
    rng = random.Random(seed)
    builders = {
        "quotes_created": (_random_quote, 2400),
        "contact_details": (_random_contact, 1500),
        "text_lines": (_random_line, 700),
        "request_store_log": (_random_stored_request, 900),
        "contact_requests": (_random_published_request, 1500),
        "word_store_log": (_random_stored_count, 200),
    }
    logs = {}
    for name, (build_record, size) in builders.items():
        sequence_numbers = rng.sample(range(10 * size), size)
        logs[name] = [
            build_record(rng) | {"seq": seq, "partition_no": rng.randrange(3)}
            for seq in sequence_numbers
        ]
    logs["contact_requests"] += logs["contact_requests"][:40]
    return logs


def _random_user_id(rng, others=150):
    if rng.random() < 1 / 3:
        return "417"
    return rng.choice([None, "", "u1 ", "U1", *(f"u{n}" for n in range(others))])


def _random_live_record(rng, key, payload):
    seconds = round(rng.choice(LIVE_DAYS) * DAY_SECONDS, -1) + 10 * rng.randrange(20)
    base_record = record(seconds + rng.choice([0, 0, 0, 0.001]), key, payload)
    lag_ms = rng.choice(
        [None, 0, 0, 10_000, 600_000, 600_001, 3 * DAY_SECONDS * 1000, -5_000]
    )
    return base_record | {
        "sent_at": None if lag_ms is None else base_record["ts"] - lag_ms
    }


def _corrupt_payload(rng, fields, null_share=0.03):
    """Randomly drop, add and reorder fields, or return a null or malformed payload."""
    if rng.random() < null_share:
        return None
    if rng.random() < 0.03:
        return rng.choice(MALFORMED_PAYLOADS)
    extra_fields = rng.choice(
        [{}, {}, {"UserID": "u2"}, {"origin": {"userId": "u3"}, "tags": [1.5]}]
    )
    retained_fields = [
        pair for pair in (fields | extra_fields).items() if rng.random() > 0.04
    ]
    return dict(rng.sample(retained_fields, len(retained_fields)))


def _random_quotes_number(rng):
    return rng.choice(
        [*range(30), "3", -1, None, 2**31 - 1, rng.choice(INVALID_NUMBERS)]
    )


def _random_quote(rng):
    user_id = _random_user_id(rng, others=250)
    event_id = f"e{rng.randrange(900)}"
    fields = {
        "eventId": event_id,
        "reference": f"r{rng.randrange(3)}",
        "userId": 417 if user_id == "417" and rng.random() < 0.2 else user_id,
        "quotesNumber": _random_quotes_number(rng),
    }
    return _random_live_record(
        rng, rng.choice([event_id, event_id, None]), _corrupt_payload(rng, fields)
    )


def _random_contact(rng):
    user_id = _random_user_id(rng, others=230)
    shared_phone = rng.choice(TELEPHONES) if rng.random() < 0.05 else None
    fields = {
        "id": rng.choice([user_id] * 12 + ["u3", "nobody", None]),
        "name": rng.choice(NAMES),
        "telephoneNumber": shared_phone
        or rng.choice([None, f"(999) 77-{rng.randrange(900):03}"]),
    }
    return _random_live_record(
        rng, user_id, _corrupt_payload(rng, fields, null_share=0.2)
    )


def _random_line(rng):
    tokens = [
        (
            "stream"
            if rng.random() < 1 / 3
            else rng.choice([*TOKENS, f"word_{rng.randrange(99)}"])
        )
        for _ in range(rng.randrange(9))
    ]
    text = rng.choice([" ", "\t", ",\r\n"]).join(tokens)
    return _random_live_record(
        rng, _random_user_id(rng, others=4), rng.choice([text] * 8 + [None, " stream "])
    )


def _random_request(rng, user_id):
    fields = {
        "userId": user_id,
        "quotesNumber": _random_quotes_number(rng),
        "reference": f"r{rng.randrange(99)}",
        "contactDetails": rng.choice(
            [
                None,
                {},
                {"name": rng.choice(NAMES), "telephoneNumber": rng.choice(TELEPHONES)},
            ]
        ),
        "deduplicatedNumber": rng.choice([0, 0, 2, "5", 2**40, None]),
        "scheduledAt": rng.choice(
            [None, *(record(s, "", "")["ts"] for s in (-9, 19, 20, 40))]
        ),
        "forwarded": rng.choice([True, False, False, None]),
    }
    return dict(list(fields.items())[: rng.choice([4, 5, 7, 7, 7, 7, 7])])


def _random_stored_request(rng):
    user_id = _random_user_id(rng)
    return record(
        -rng.randrange(1, 9),
        user_id,
        _corrupt_payload(rng, _random_request(rng, user_id), 0.1),
    )


def _random_published_request(rng):
    user_id = _random_user_id(rng)
    key = rng.choice([user_id, "event", None])
    return record(
        -rng.randrange(1, 99), key, _corrupt_payload(rng, _random_request(rng, user_id))
    )


def _random_stored_count(rng):
    word = rng.choice(
        [None, "stream", "STREAM", "short", *(f"word_{n}" for n in range(90, 110))]
    )
    stored_count = rng.choice([None, 0, 5, 2**31 - 1, 2**31 - 1])
    return record(-rng.randrange(1, 9), word, None, stored_count=stored_count)
