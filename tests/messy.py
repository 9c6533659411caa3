"""A small campaign dataset with frequent edge cases. All IDs and invalid values are synthetic.

The data is skewed: one shared account holds a third of the events, and many are duplicates.
"""

import json
import math
import random

from offercast.plans.events import COMPLETED, RECEIVED, TRANSACTION, VIEWED

SHARED_ACCOUNT = "walk-in"

PORTFOLIO = [
    ("a", "bogo", 5, 5, 7.0, ["email", "mobile", "social"]),
    ("b", "discount", 10, 2, 2.5, ["web", "email", "web", None]),
    ("b2", "discount", 12, 2, 0.0, ["web"]),
    ("b3", "discount", 14, 2, 9.0, ["email"]),
    ("c", "informational", 0, 0, 3.0, ["mobile"]),
    ("d", None, None, 3, math.nan, None),
    ("e", "BOGO", 7, None, -1.0, []),
    ('f,"1"', "Informational", 1, 8, 1e300, ["Social", "mobile"]),
    ("unsent", "bogo", 9, 9, math.inf, ["social"]),
]
EDGE_CASE_PERSONS = [" p1", "P1", "", "two\nlines", 'say "hi", \\', "\u00e9", "e\u0301"]
EDGE_CASE_AMOUNTS = [
    "",
    "NaN",
    "Infinity",
    "1e999",
    "7,40",
    " 3",
    "3\n",
    "+1",
    "01",
    "1.",
    "2d",
    None,
]
EDGE_CASE_EVENTS = [None, "Offer Viewed", "offer completed ", "TRANSACTION"]
EDGE_CASE_DATES = [
    None,
    0,
    -20200101,
    20230229,
    15000229,
    20241301,
    2020101,
    202001011,
    20240315,
]
MALFORMED_LINES = [
    None,
    "",
    "   ",
    "42",
    "[]",
    "null",
    '{"id": "cut',
    '{"id": 7}',
    "{} trailing",
]


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    members = [f"p{number}" for number in range(120)] + EDGE_CASE_PERSONS
    profiles = [_generate_profile(rng, person) for person in members]
    profiles.append((SHARED_ACCOUNT, 118, 20200101, None, None))
    persons = [*members, "stranger", None]
    offers = [offer[0] for offer in PORTFOLIO[:-1]] + ["unlisted"]

    events = [
        event
        for person in persons
        for event in _generate_events(rng, person, offers, 6)
    ]
    events += _generate_events(rng, SHARED_ACCOUNT, offers[:2], 300)
    events += [
        (SHARED_ACCOUNT, event_type, 336, {"offer id": "a"})
        for event_type in [RECEIVED, VIEWED] * 150
    ]
    rng.shuffle(events)
    event_log = [(3 * position - 50, *event) for position, event in enumerate(events)]
    stored_events = event_log[:-500]
    incoming_events = event_log[-550:]
    rng.shuffle(stored_events)

    def sample_person_offer() -> tuple:
        person = SHARED_ACCOUNT if rng.random() < 0.3 else rng.choice(persons)
        return person, rng.choice([*offers, None])

    labels = [0, 0, 0, 1, 1, None, -1]
    profile_updates = [
        _generate_profile(rng, rng.choice([*members[:20], "new", None]))
        for _ in range(40)
    ]
    return {
        "portfolio": PORTFOLIO,
        "member_profiles": profiles,
        "transcript": stored_events,
        "score_requests": [(7 * row, *sample_person_offer()) for row in range(600)],
        "past_predictions": [
            (row, *sample_person_offer(), rng.choice(labels)) for row in range(300)
        ],
        "past_outcomes": [(row, rng.choice(labels)) for row in range(320, 10, -1)],
        "portfolio_lines": _make_json_lines(
            ["id", "offer_type", "difficulty", "reward", "duration", "channels"],
            PORTFOLIO,
        ),
        "profile_lines": _make_json_lines(
            ["id", "age", "became_member_on", "gender", "income"],
            profile_updates + profiles[30:40],
        ),
        "transcript_lines": _make_log_lines(rng, incoming_events),
        "request_lines": [
            (0, "f", "person,offer_id"),
            (1, "f", "p1,a"),
            (2, "f", '"open,a'),
        ],
    }


def _maybe_inject_edge_case(
    rng: random.Random, value: object, edge_cases: list, rate: float = 0.04
) -> object:
    return rng.choice(edge_cases) if rng.random() < rate else value


def _generate_profile(rng: random.Random, person: str | None) -> tuple:
    return (
        person,
        _maybe_inject_edge_case(
            rng, rng.randint(18, 90), [118, 118, 118, None, 0, -3], 0.25
        ),
        _maybe_inject_edge_case(
            rng, rng.randint(2015, 2023) * 10_000 + 228, EDGE_CASE_DATES, 0.15
        ),
        _maybe_inject_edge_case(rng, rng.choice("FMO"), [None, "m", " F", ""], 0.15),
        _maybe_inject_edge_case(
            rng, rng.randint(3, 12) * 1e4, [None, math.nan, math.inf], 0.1
        ),
    )


def _generate_events(
    rng: random.Random, person: str | None, offers: list[str], num_receipts: int
) -> list[tuple]:
    events = []
    for _ in range(num_receipts):
        offer = rng.choice(offers)
        hour = rng.choice([-30, 0, 168, 336, 504, 576, 576, 590])
        responses = rng.choice(
            [[], [VIEWED], [COMPLETED, VIEWED], *[[VIEWED, COMPLETED]] * 3]
        )
        for event_type in [RECEIVED, *responses, TRANSACTION, TRANSACTION]:
            if event_type == TRANSACTION:
                amount = _maybe_inject_edge_case(
                    rng, f"{rng.uniform(-5, 40):.2f}", EDGE_CASE_AMOUNTS, 0.1
                )
                if person == SHARED_ACCOUNT:
                    amount = _maybe_inject_edge_case(
                        rng, amount, ["1e15", "2.5E+25", "-0"], 0.01
                    )
                payload = {"amount": amount}
            else:
                payload = {"offer_id" if event_type == COMPLETED else "offer id": offer}
            edge_case_payloads = [
                None,
                {},
                {"offer id": None, "offer_id": offer},
                {"z": "1", **payload},
            ]
            events.append(
                (
                    person,
                    _maybe_inject_edge_case(rng, event_type, EDGE_CASE_EVENTS),
                    _maybe_inject_edge_case(rng, hour, [None], 0.02),
                    _maybe_inject_edge_case(rng, payload, edge_case_payloads),
                )
            )
            hour += rng.choice([0, 0, 6, 60, 200])
    return events


def _make_json_lines(field_names: list[str], records: list[tuple]) -> list[tuple]:
    def is_json_compliant(value: object) -> bool:
        return not isinstance(value, float) or math.isfinite(value)

    objects = [
        {n: v for n, v in zip(field_names, row, strict=True) if is_json_compliant(v)}
        for row in records
    ]
    return list(enumerate([*MALFORMED_LINES, *map(json.dumps, objects)]))


def _make_log_lines(rng: random.Random, event_log: list[tuple]) -> list[tuple]:
    lines = []
    for seq, *fields in event_log:
        line = json.dumps(
            dict(zip(["person", "event", "time", "value"], fields, strict=True))
        )
        lines.append(
            (
                seq,
                f"log-{seq % 3}.jsonl",
                _maybe_inject_edge_case(rng, line, MALFORMED_LINES),
            )
        )
    return lines + rng.sample(lines, 40)
