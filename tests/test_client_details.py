"""Client ids from JSON details, on texts made up for this test."""

from __future__ import annotations

from profitloom.functions.keys import client_ref, json_is_object

CASES = [
    # text, is one JSON object, client id
    ('{"clientId":"5"}', True, "5"),
    (' {"a": {"clientId": 1}, "clientId": 7} ', True, "7"),
    ('{"clientId":12345678901234567890123}', True, "12345678901234567890123"),
    ('{"clientId":1e3}', True, "1e3"),
    ('{"clientId": -1.50, "a": 2}', True, "-1.50"),
    ('{"a": {"clientId": 2.5}, "clientId": 1.50}', True, "1.50"),
    ('{"clientId": 1.5, "a": "\\"clientId\\": 1.50"}', True, "1.5"),
    ('{"clientId":"1000.0"}', True, "1000.0"),
    ('{"clientId":null}', True, None),
    ('{"ClientId":"5"}', True, None),
    ("{}", True, None),
    ('{"clientId":"4","clientId":"5"}', True, "5"),
    ('{"clientId":"5"} xyz', False, None),
    ('{"clientId":"5"}] xyz', False, None),
    ('{"clientId":"5"}, {"clientId":"6"}', False, None),
    ("{'clientId':'5'}", False, None),
    ('{"clientId":"5"', False, None),
    ('["clientId"]', False, None),
    ('"{}"', False, None),
    ("5", False, None),
    ("", False, None),
    (None, None, None),
]


def test_client_ids_need_one_valid_object(spark):
    rows = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, t string")
    got = rows.select("i", json_is_object(rows.t), client_ref(rows.t)).orderBy("i").collect()
    assert [(CASES[r[0]][0], r[1], r[2]) for r in got] == CASES
