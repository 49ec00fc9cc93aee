"""Tests that Spark feed parsing matches Python's JSON parser. Malformed lines are synthetic."""

import json
import random
import re

from shelfword.operators.feed import parse_lines
from tests.support import create_feed_df, to_tuples

JSON_VALUES = [
    *"null true false 0 -0 0.0 -0.0 0e5 7 -7 12.0 12.5 100.0 1e3 9223372036854775808".split(),
    *(
        "[]",
        "[ ]",
        "{}",
        '""',
        '" "',
        '"0"',
        '"null"',
        '"7"',
        '["а", " б"]',
        '["а", 1]',
    ),
    *map(json.dumps, ["\0", "а\N{THIN SPACE}", "\N{FIRE}", "\t/\b"]),
    '"\x7f\x85а\N{LINE SEPARATOR}"',
]
JSON_KEYS = ["imt_name", "name", "price_u", "colors", "x", r"\u006eame"]
CORRUPTION_TOKENS = [
    *'{}[],:"\\ \t\r\f\0/#+-.eE0\xa0\N{BYTE ORDER MARK}',
    "/**/",
    "NaN",
    "'",
]


def normalize_decimal(text: str | None) -> str | None:
    """Return the canonical form of a decimal, which may have extra digits or another exponent."""
    is_decimal = re.fullmatch(
        r"-?[0-9]+(?=[.eE])(\.[0-9]+)?([eE][+-]?[0-9]+)?", text or ""
    )
    return repr(float(text)) if is_decimal else text


def get_expected_parse_result(line: str) -> tuple:
    """Return (reason,) for a rejected line, or (None, title, price) for a valid one."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        record = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return ("invalid_json",)
    if not isinstance(record, dict):
        return ("not_object",)
    price = record.get("price_u")
    colors = record.get("colors")
    if price and isinstance(price, str | list | dict):
        return ("bad_price",)
    if isinstance(colors, list) and not all(isinstance(color, str) for color in colors):
        return ("bad_colors",)
    title = record.get("imt_name") or record.get("name") or ""
    if isinstance(title, float):
        title = repr(title)
    elif not isinstance(title, str):
        title = json.dumps(title, ensure_ascii=False, separators=(",", ":"))
    # An unpaired surrogate cannot be encoded as UTF-8 and is stored as a question mark.
    title = title.encode(errors="replace").decode()
    title = title.translate({9: 32, 10: 32, 13: 32}).strip() or None
    return None, normalize_decimal(title), (price or 0) / 100


def test_parse_lines_matches_python_json_on_fuzzed_input(spark):
    rng = random.Random(3)
    lines = []
    for _ in range(20_000):
        keys = rng.choices(JSON_KEYS, k=3)
        line = (
            "{" + ",".join(f'"{key}":{rng.choice(JSON_VALUES)}' for key in keys) + "}"
        )
        if rng.random() < 0.6:
            pos = rng.choice([0, len(line), *rng.choices(range(len(line)), k=4)])
            line = (
                line[:pos]
                + rng.choice(CORRUPTION_TOKENS)
                + line[pos + rng.randint(0, 1) :]
            )
        lines.append(line)
    parsed_df = parse_lines(create_feed_df(spark, lines)).select(
        "line", "reason", "raw_title", "price"
    )
    for line, reason, title, price in to_tuples(parsed_df):
        actual = (reason,) if reason else (None, normalize_decimal(title), price)
        assert actual == get_expected_parse_result(line), line
