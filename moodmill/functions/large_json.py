"""A strict parser for JSON bodies that are too large or too deeply nested for Spark's parser."""

import json
import re

_WHITESPACE = " \t\n\r"
_TOKEN = re.compile(
    rf"""[{_WHITESPACE}]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}})*+")
      | (?P<scalar>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)
      | (?P<mark>.))""",
    re.VERBOSE | re.DOTALL,
)
_VALUE_START_TOKENS = ("string", "scalar", "{", "[")


def extract_string_field(body: str, key: str) -> str | None:
    """Return the string value of a top-level `key`, using its last occurrence if duplicated.

    Return None if the value is missing or not a string, or if `body` is not exactly one object.
    Other values are not decoded and nesting uses an explicit stack, so size and depth are unlimited.
    """
    stack = []
    expected = ("{",)
    is_target = False
    raw_value = None
    for token in _TOKEN.finditer(body.rstrip(_WHITESPACE)):
        token_type = token["mark"] or token.lastgroup
        if token_type == "string" and "name" in expected:
            is_target = len(stack) == 1 and json.loads(token[token_type]) == key
            expected = (":",)
            continue
        if token_type not in expected:
            return None
        if is_target and token_type in _VALUE_START_TOKENS:
            is_target, raw_value = False, token["string"]
        expected = _next_allowed_tokens(token_type, stack)
    if expected or raw_value is None:
        return None
    # Lone surrogates are valid JSON but cannot be encoded as UTF-8.
    return json.loads(raw_value).encode(errors="replace").decode()


def _next_allowed_tokens(token_type: str, stack: list[str]) -> tuple[str, ...]:
    """Return the token types allowed next, updating the `stack` of closing brackets in place."""
    match token_type:
        case "{":
            stack.append("}")
            return ("name", "}")
        case "[":
            stack.append("]")
            return (*_VALUE_START_TOKENS, "]")
        case ":":
            return _VALUE_START_TOKENS
        case ",":
            return ("name",) if stack[-1] == "}" else _VALUE_START_TOKENS
        case "}" | "]":
            stack.pop()
    return (",", stack[-1]) if stack else ()
