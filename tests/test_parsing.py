"""Test the strict line parser against Python's json module. Malformed lines are synthetic."""

import json
import random
from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sproutline.operators.parsing import (
    classify_lines,
    parse_counting_fields,
    line_creations,
    parse_events,
)
from sproutline.operators.quality import (
    profile_field_types,
    get_first_events,
    count_payload_key_sets,
)
from sproutline.sources import schemas
from tests.compare import rows
from tests.factory import EDGE_CASE_LINES, make_lines_df

VALID_JSON_LINE = json.dumps(
    {
        "id": "7",
        "type": "CreateEvent",
        "repo": {"id": 5, "name": "a/b"},
        "payload": {
            "commits": [{"sha": "c", "author": {"name": "d\n"}}],
            "ref_type": "repository",
        },
        "public": True,
        "score": 1.5e-07,
        "created_at": "2019-01-05T23:30:00-08:00",
    }
)


def parse_json_object(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def corrupted_lines():
    """Return truncations at both ends and random mutations of a valid line, plus edge cases."""
    rng = random.Random(0)
    lines = [VALID_JSON_LINE[:n] for n in range(len(VALID_JSON_LINE))] + [
        VALID_JSON_LINE[n:] for n in range(len(VALID_JSON_LINE))
    ]
    for _ in range(6000):
        line = VALID_JSON_LINE
        for _ in range(rng.choice([1, 1, 2, 3])):
            pos = rng.randrange(len(line) + 1)
            inserted = rng.choice(["", *'{}[]",:\\ 0x'])
            n_removed = rng.choice([0, 1, 1, 9])
            line = line[:pos] + inserted + line[pos + n_removed :]
        lines.append(line)
    return (
        lines
        + EDGE_CASE_LINES
        + [VALID_JSON_LINE[:-1] + suffix for suffix in (",}", ', "x": NaN}')]
    )


def test_parse_events_keeps_only_lines_with_single_json_object(spark):
    lines = corrupted_lines()
    expected = [
        (n,) for n, line in enumerate(lines) if parse_json_object(line) is not None
    ]
    lines_df = make_lines_df(spark, {"a.json": lines})
    for schema in (
        schemas.COUNTING_SCHEMA,
        schemas.RAW_EVENT_SCHEMA,
        "payload map<string, string>",
    ):
        assert rows(parse_events(lines_df, schema), "line_id") == expected


def test_text_prefilter_keeps_all_creations(spark):
    def is_creation(record):
        payload = (record or {}).get("payload")
        if not isinstance(payload, dict):
            return False
        ref_types = [payload.get("object"), payload.get("ref_type")]
        return "repository" in ref_types and record.get("type") in (
            "CreateEvent",
            "Event",
        )

    word = "repository"
    escaped = [
        word[:n] + f"\\u{ord(word[n]):04X}" + word[n + 1 :] for n in range(len(word))
    ]
    lines = corrupted_lines() + [
        VALID_JSON_LINE.replace(word, variant) for variant in escaped
    ]
    expected = [
        (n,) for n, line in enumerate(lines) if is_creation(parse_json_object(line))
    ]
    assert (
        rows(line_creations(make_lines_df(spark, {"a.json": lines})), "line_id")
        == expected
    )


def test_parse_counting_fields_skips_blank_lines_and_nulls_malformed_lines(spark):
    lines = ["", " \t", "{cut", '{"type":7,"created_at":true,"payload":"text"}']
    parsed_df = parse_counting_fields(make_lines_df(spark, {"a.json": lines}))
    assert rows(parsed_df) == [(None, None, None, None), ("true", "7", None, None)]


def test_number_in_string_field_preserves_original_text(spark):
    numbers = ["1.50", "1e3", "-0", "12345678901234567890.5", "-0.0E+2", "7"]
    template = """{"note": "\\"id\\":2.50,", "\\u0069d" : # , "repo": {"id":-0}, "type":#,
        "payload": {"size": 2.50, "description":#}}"""
    lines_df = make_lines_df(
        spark, {"a.json": [template.replace("#", number) for number in numbers]}
    )
    assert rows(parse_counting_fields(lines_df), "type") == sorted(zip(numbers))
    assert rows(get_first_events(lines_df, 9), "line_id", "type") == list(
        enumerate(numbers)
    )
    assert rows(
        parse_events(lines_df, schemas.COUNTING_WITH_IDS_SCHEMA), "line_id", "id"
    ) == list(enumerate(numbers))
    typed_rows = rows(
        classify_lines(lines_df), "id", "payload.description", "repo.id", "payload.size"
    )
    assert typed_rows == sorted((number, number, 0, None) for number in numbers)
    assert rows(parse_events(lines_df, "note string").select("note").distinct()) == [
        ('"id":2.50,',)
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    invalid_fields = {"actor": "plain", "org": [1], "public": "yes", "id": {"a": 1}}
    line = json.dumps(
        {
            **invalid_fields,
            **{
                k: v
                for k, v in json.loads(VALID_JSON_LINE).items()
                if k not in invalid_fields
            },
        }
    )
    classified_df = classify_lines(make_lines_df(spark, {"a.json": [line]}))
    assert rows(classified_df, *invalid_fields) == [(None, None, None, None)]
    valid_values = rows(classified_df, "status", "event_date", "repo.id", "n_commits")
    assert valid_values == [("dated", date(2019, 1, 6), 5, 1)]


def test_duplicate_json_keys_are_counted_once(spark):
    lines_df = make_lines_df(
        spark, {"a.json": ['{"payload":{"b":1,"a":{"x":1,"x":2},"b":2}}']}
    )
    assert rows(count_payload_key_sets(lines_df)) == [("a,b", 1, 1)]
    assert rows(profile_field_types(lines_df), "field_name", "n") == [
        ("a", 1),
        ("b", 1),
        ("payload", 1),
    ]


def test_get_first_events_skips_long_runs_of_malformed_lines(spark):
    lines_df = make_lines_df(spark, {"a.json": ["{}"] + ["junk"] * 500 + ["{}"] * 5})
    assert rows(get_first_events(lines_df, 3), "line_id") == [(0,), (501,), (502,)]


JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
}
JSON_TYPES |= {dict: "object", type(None): "null"}
TEXT = st.text('{["\\: ts1é😀', max_size=6)
SCALARS = st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | TEXT
VALUES = (
    SCALARS | st.lists(SCALARS, max_size=3) | st.dictionaries(TEXT, SCALARS, max_size=3)
)
OBJECTS = st.dictionaries(TEXT, VALUES, max_size=6)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.tuples(OBJECTS, OBJECTS, st.booleans()), min_size=5, max_size=10))
def test_profiled_field_types_match_json_types(spark, cases):
    events = [
        ({**fields, "payload": payload}, escape) for fields, payload, escape in cases
    ]
    lines = [json.dumps(record, ensure_ascii=escape) for record, escape in events]
    expected = {
        (parent, key, JSON_TYPES[type(value)])
        for record, _ in events
        for parent, body in [("event", record), ("payload", record["payload"])]
        for key, value in body.items()
    }
    profile_df = profile_field_types(make_lines_df(spark, {"a.json": lines}))
    assert set(rows(profile_df, "parent", "field_name", "json_type")) == expected
