"""Strict JSON parsing that requires the entire input string to be valid."""

import uuid

from pyspark.sql import DataFrame

_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'complaint')"

# The field name is random so that input data cannot spoof it.
_SENTINEL = f"seal_{uuid.uuid4().hex}"


def parse_json_sql(
    json_col: str, schema: str, result: str = "document", forgive_types: bool = True
) -> str:
    """Build SQL that parses `json_col` with `schema` and returns `result`, an expression over the parsed `document`.

    Invalid JSON yields null. Spark's parsers stop after the first value and ignore trailing content, so the
    input is wrapped in an array, followed by a sentinel element, and is accepted only if the parsed array
    contains exactly those two elements. `schema` must be a struct or an array of structs.

    `from_json` handles most rows, but cannot distinguish syntax errors from type mismatches. The few records it
    flags as corrupt fall back to the slower variant parser, which rejects syntax errors and reads mismatched
    values as null. If `forgive_types` is false, either problem makes the whole result null.
    """
    is_array = schema.lstrip().startswith("array")
    sentinel_json = (
        f'[{{"{_SENTINEL}":true}}]' if is_array else f'{{"{_SENTINEL}":true}}'
    )
    wrapped_json = f"""concat('{{"{_SENTINEL}":[', {json_col}, ',{sentinel_json}]}}')"""
    fields = f"{_SENTINEL}: array<{schema.replace('struct<', f'struct<{_SENTINEL}: boolean, ', 1)}>"
    primary_parse = (
        f"from_json({wrapped_json}, 'struct<{fields}, complaint: string>', {_OPTIONS})"
    )
    fallback_parse = (
        f"try_variant_get(try_parse_json({wrapped_json}), '$', 'struct<{fields}>')"
        if forgive_types
        else "NULL"
    )
    parsed_array = f"if(opinion.complaint IS NULL, struct(opinion.{_SENTINEL}), {fallback_parse}).{_SENTINEL}"
    has_sentinel = (
        f"get(get(listed, 1), 0).{_SENTINEL}"
        if is_array
        else f"get(listed, 1).{_SENTINEL}"
    )
    validated_result = f"if(size(listed) = 2 AND {has_sentinel}, {_let_sql('document', 'listed[0]', result)}, NULL)"
    return _let_sql(
        "listed", _let_sql("opinion", primary_parse, parsed_array), validated_result
    )


def with_struct_fields(df: DataFrame, struct_sql: str) -> DataFrame:
    """Expand an expensive SQL struct expression into columns, evaluating it once per row.

    Spark inlines a projected expression into every filter that references it, but never inlines a generator.
    """
    return df.selectExpr("*", f"inline(array({struct_sql}))")


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that binds `name` to `value` in `body`, evaluating `value` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
