"""Parse loosely typed JSON objects, preserving each member's original JSON type.

Lines are parsed in the JVM first. That parser rejects duplicate keys, very long strings, keys and
numbers, and very deep nesting. It also rounds numbers with an exponent or many digits. Only the
affected lines fall back, in the same pass, to Python's parser, which has no such limits.
"""

import json
import re
from collections.abc import Sequence
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfword.functions.arrays import evaluate_once

# Schema of an object member: its JSON type, its text, and its elements if it is a string array.
_MEMBER_TYPE = pa.struct(
    {"type": pa.string(), "text": pa.string(), "strings": pa.list_(pa.string())}
)
_PARSED_LINE_TYPE = pa.struct(
    {"is_json": pa.bool_(), "record": pa.map_(pa.string(), _MEMBER_TYPE)}
)
# Text representations of falsy values other than null and "".
_FALSY_LITERALS = ("false", "0", "0.0", "[]", "{}")
# Numbers with an exponent of four or more digits are kept verbatim instead of being expanded.
_LONG_EXPONENT = re.compile(r"[eE][+-]?0*[1-9][0-9]{3}")
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|([\[{])|([\]}])', re.DOTALL)
# Arrays and objects nested deeper than this are validated individually, then replaced by ``[]``.
_MAX_PARSE_DEPTH = 100


def parse_json_lines(lines: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Add ``is_json`` and, for objects, a ``record`` member map, optionally limited to ``keys``."""
    native_result = evaluate_once(
        _parse_single_value(), lambda value: _parse_variant(value, keys)
    )
    # A generator blocks predicate pushdown, so downstream filters don't each reparse the line.
    native_df = lines.withColumn("_parsed", F.explode_outer(F.array(native_result)))

    @F.arrow_udf(from_arrow_type(_PARSED_LINE_TYPE))
    def parse_in_python(fallback_lines: pa.Array) -> pa.Array:
        results = [
            _parse_line(line, keys) for line in fallback_lines.drop_null().to_pylist()
        ]
        not_null = fallback_lines.is_valid().to_numpy(zero_copy_only=False)
        return pa.array(results, _PARSED_LINE_TYPE).take(
            pa.array(not_null.cumsum() - 1, mask=~not_null)
        )

    fallback_line = F.when(
        F.isnull("_parsed"), F.coalesce("line", F.lit("")).cast("binary")
    )
    parsed_df = native_df.withColumn(
        "_parsed", F.coalesce("_parsed", parse_in_python(fallback_line))
    )
    return parsed_df.select(*lines.columns, F.inline_outer(F.array("_parsed")))


def member_text_or_null(member: Column) -> Column:
    """Return a member's text, or null if it is missing, null, false, 0, "", [] or {}."""
    text = member["text"]
    return F.when(
        (text != "") & ((member["type"] == "string") | ~text.isin(*_FALSY_LITERALS)),
        text,
    )


def _parse_single_value() -> Column:
    """Parse ``line`` as a variant, returning null unless it contains exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the line is parsed
    as ``[line, hash(line)]`` and accepted only if the second element equals that hash.
    """
    line_hash = F.xxhash64("line")
    wrapped = F.concat(
        F.lit("["), "line", F.lit(","), line_hash.cast("string"), F.lit("]")
    )

    def unwrap(pair: Column) -> Column:
        hash_matches = F.try_variant_get(pair, "$[1]", "bigint") == line_hash
        return F.when(hash_matches, F.try_variant_get(pair, "$[0]", "variant"))

    return evaluate_once(F.try_parse_json(wrapped), unwrap)


def _parse_variant(value: Column, keys: Sequence[str] | None) -> Column:
    """Return the same result as ``_parse_line``, or null if the line needs the Python fallback."""
    variants = value.try_cast("map<string, variant>")
    selected_variants = (
        F.map_filter(variants, lambda key, _: key.isin(*keys)) if keys else variants
    )

    def build_result_if_exact(record: Column) -> Column:
        is_rounded = F.array_contains(
            F.map_values(record)["type"], "rounded"
        ).eqNullSafe(True)
        return F.when(
            ~is_rounded, F.struct(F.lit(True).alias("is_json"), record.alias("record"))
        )

    members = F.transform_values(
        selected_variants, lambda _, member: _variant_to_member(member)
    )
    return F.when(value.isNotNull(), evaluate_once(members, build_result_if_exact))


def _variant_to_member(value: Column) -> Column:
    text = value.cast("string")
    elements = value.cast("array<string>")

    def build_member(
        json_type: str, member_text: Column = text, strings: Column | None = None
    ) -> Column:
        fields = F.lit(json_type), member_text, F.lit(strings).cast("array<string>")
        return F.struct(
            *[field.alias(name) for field, name in zip(fields, _MEMBER_TYPE.names)]
        )

    def convert_by_schema(schema: Column) -> Column:
        is_string_array = schema.isin("ARRAY<STRING>", "ARRAY<VOID>") & F.forall(
            elements, F.isnotnull
        )
        # Spark formats 12.0 as 12. Only its DECIMAL type distinguishes it from an integer (BIGINT).
        is_whole_decimal = schema.rlike(r"\ADECIMAL\(([0-9]|1[0-8]),0\)")
        return (
            F.when(schema == "STRING", build_member("string"))
            .when(schema.isNull() | (schema == "VOID"), build_member("null"))
            .when(schema == "BOOLEAN", build_member("boolean"))
            .when(
                schema.startswith("ARRAY"),
                build_member("array", text, F.when(is_string_array, elements)),
            )
            .when(schema.startswith("OBJECT"), build_member("object"))
            .when(schema == "DOUBLE", build_member("rounded"))
            .otherwise(
                build_member(
                    "number",
                    F.concat(text, F.when(is_whole_decimal, ".0").otherwise("")),
                )
            )
        )

    return evaluate_once(F.schema_of_variant(value), convert_by_schema)


class _RawNumber:
    """A JSON number of arbitrary length, stored as its original literal."""

    def __init__(self, literal: str):
        self.written = literal

    def digits(self) -> str:
        if _LONG_EXPONENT.search(self.written):
            return self.written
        integer_part, _, fraction = format(
            Decimal(self.written) or Decimal(0), "f"
        ).partition(".")
        is_integer = self.written.lstrip("-").isdigit()
        return (
            integer_part
            if is_integer
            else f"{integer_part}.{fraction.rstrip('0') or 0}"
        )

    def value(self) -> float:
        return (
            json.loads(self.written) if len(self.written) < 40 else float(self.written)
        )


_JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    _RawNumber: "number",
    str: "string",
    list: "array",
    dict: "object",
}


def _parse_line(line: bytes, keys: Sequence[str] | None) -> dict:
    try:
        value = _load(line.decode(errors="replace"))
    except ValueError:
        return {"is_json": False}
    if not isinstance(value, dict):
        return {"is_json": True}
    selected_keys = [key for key in keys or value if key in value]
    return {
        "is_json": True,
        "record": {
            _replace_lone_surrogates(k): _python_to_member(value[k])
            for k in selected_keys
        },
    }


def _load(line: str) -> Any:
    """Parse the line as exactly one standard JSON value, or raise ``ValueError``."""
    if line.count("[") + line.count("{") <= _MAX_PARSE_DEPTH:
        return _load_depth_limited(line)
    stack: list[list[str]] = [[]]
    offset = 0
    for token in _STRING_OR_BRACKET.finditer(line):
        if token[1]:
            stack[-1].append(line[offset : token.start()])
            stack.append([])
            offset = token.start()
        elif token[2] and len(stack) > 1:
            container = "".join([*stack.pop(), line[offset : token.end()]])
            offset = token.end()
            if len(stack) > _MAX_PARSE_DEPTH:
                _load_depth_limited(container)
                container = "[]"
            stack[-1].append(container)
    if len(stack) > 1:
        raise ValueError("A list or object is never closed")
    return _load_depth_limited("".join([*stack[0], line[offset:]]))


def _load_depth_limited(text: str) -> Any:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is no standard JSON")

    return json.loads(
        text,
        parse_int=_RawNumber,
        parse_float=_RawNumber,
        parse_constant=reject_constant,
    )


def _python_to_member(value: Any) -> dict:
    member = {"type": _JSON_TYPE_NAMES[type(value)]}
    if isinstance(value, str):
        member["text"] = _replace_lone_surrogates(value)
    elif isinstance(value, _RawNumber):
        member["text"] = value.digits()
    elif value is not None:
        text = json.dumps(
            value, ensure_ascii=False, separators=(",", ":"), default=_RawNumber.value
        )
        member["text"] = _replace_lone_surrogates(text)
    if isinstance(value, list) and all(isinstance(element, str) for element in value):
        member["strings"] = list(map(_replace_lone_surrogates, value))
    return member


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which UTF-8 cannot encode, with question marks to match the JVM."""
    return text.encode(errors="replace").decode()
