import json

from hypothesis import given, settings
from hypothesis import strategies as st
from moodmill.functions.large_json import extract_string_field

# Synthetic JSON fragments for fuzzing. Most combinations produce malformed request bodies.
FUZZ_FRAGMENTS = [
    *"{}[]:, \n",
    '"text"',
    '"text":"a"',
    '"\\n"',
    '"\\x"',
    '"',
    "1",
    "-",
    ".5",
    "e3",
    "null",
]


def reference_parse_body(body: str | None) -> str | None:
    try:
        value = json.loads(body or "", parse_constant=int)
    except ValueError:
        return None
    text = value.get("text") if isinstance(value, dict) else None
    return text if isinstance(text, str) else None


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=5).map("".join))
def test_extract_string_field_matches_stdlib_json(fragment):
    for template in (
        "{%s}",
        '{"text":"b","c":%s}',
        '{"c":[%s],"text":""}',
        '{"text":"b"}%s',
    ):
        assert extract_string_field(
            template % fragment, "text"
        ) == reference_parse_body(template % fragment)
