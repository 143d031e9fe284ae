from __future__ import annotations

import json
import random
from collections import Counter

from rollbook.plans.history import validate_snapshots
from rollbook.schemas import SNAPSHOT_QUARANTINE, STUDENT_SNAPSHOTS
from rollbook.sources.json_arrays import explode_objects
from tests.helpers import row_multiset, make_df, listed, make_table_df

# All payloads below, valid or deliberately malformed, are synthetic test data.
VALID_PAYLOADS = [
    "[]",
    " [ {} ]\n",
    '[{"a":1.50,"b":true},{"a":-0,"b":1E+2},{"a":123456789012345678901234567890.10}]',
    '[{"a":{"a":"inner"},"b":["x"]},{"a":"{\\"a\\":1}","b":"[1]"},{"a":null,"c":{"b":1}}]',
    '[{"a":" \\u00e9\\n\\\\","b":"\\ud842\\udfb7 $1 =","A":"other"},{"\\u0061":"=7","b":""}]',
    '[{"end":true,"=a":"x","a" : 12 , "b":false}]',
    json.dumps([{"a": "x\\" * 50_000}]),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    '{"a":"x"}',
    '[{"a":"x"}] and more',
    '[{"a":"x"}]]',
    '[{"a":"x"}],[{"end":true}]',
    '[{"a":"x"}],[{"end":true}]]',
    '[{"a":"x"},]',
    '[{"a":"x"},null]',
    '[{"a":"x"},1]',
    '[[{"a":"x"}]]',
    '[{"a":"x"},""]',
    "[{'a':'x'}]",
    '[{"a":007}]',
    '[{"a":NaN}]',
    '[{"a":1.}]',
    "[{1:2}]",
    '[{"a":"x\ny"}]',
    '[{"a":"x \\12}]',
    '[{"a":"x"},{"a":"y',
]


def reference_parse(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    def scalar_to_string(value):
        if isinstance(value, bool):
            return json.dumps(value)
        return value if isinstance(value, str) else None

    try:
        array = json.loads(
            payload or "",
            parse_int=str,
            parse_float=str,
            parse_constant=reject_constant,
        )
    except ValueError:
        array = None
    if not isinstance(array, list) or not all(
        isinstance(element, dict) for element in array
    ):
        return [(0, None, None)]
    return [
        (n, scalar_to_string(e.get("a")), scalar_to_string(e.get("b")))
        for n, e in enumerate(array, start=1)
    ]


def assert_parse_matches_reference(payloads):
    parsed = explode_objects(
        make_df("id int, doc string", enumerate(payloads)), "doc", ["a", "b"]
    )
    expected = Counter(
        (n, *row) for n, doc in enumerate(payloads) for row in reference_parse(doc)
    )
    actual = row_multiset(parsed, "id position a b")
    assert [payloads[row[0]] for row in (actual - expected) + (expected - actual)] == []


def test_preserves_values_and_detects_malformed_payloads():
    assert all(
        reference_parse(payload) == [(0, None, None)] for payload in MALFORMED_PAYLOADS
    )
    assert_parse_matches_reference(VALID_PAYLOADS + MALFORMED_PAYLOADS)


def test_parsing_fuzzed_payloads_matches_strict_parser():
    rng = random.Random(7)
    payloads = []
    for _ in range(5000):
        payload = rng.choice([VALID_PAYLOADS[2], VALID_PAYLOADS[3], VALID_PAYLOADS[5]])
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(payload))
            inserted = rng.choice(["", "true", *'"\\,:[]{}0 1.e-+'])
            payload = payload[:pos] + inserted + payload[pos + rng.randint(0, 2) :]
        payloads.append(payload)
    assert_parse_matches_reference(payloads)


def test_invalid_records_and_payloads_are_quarantined_once(warehouse):
    record = dict(
        external_ref="S1", full_name="", program_code=7, effective_from="2026-01-31"
    )
    payload = json.dumps(
        [
            record,
            {**record, "effective_from": "2026-02-30"},
            {**record, "full_name": None},
        ]
    )
    rows = [(1, 1, payload), (2, 1, payload[:40])]
    snapshots = make_table_df(STUDENT_SNAPSHOTS, "payload_id batch_no payload", rows)

    for _ in range(2):
        parsed = validate_snapshots(warehouse, snapshots)
    assert listed(parsed.filter("outcome = 'valid'"), "position program_code") == [
        (1, "7")
    ]
    quarantined = warehouse.read(SNAPSHOT_QUARANTINE).sort("payload_id", "position")
    assert listed(quarantined, "position reason source_text") == [
        (2, "invalid", "2026-02-30"),
        (3, "invalid", "2026-01-31"),
        (0, "bad_payload", payload[:40]),
    ]
