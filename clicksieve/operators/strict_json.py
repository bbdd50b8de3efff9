"""JSON parsing that is strict enough for validation and ignores unrequested fields.

A plain `from_json` coerces any value to a string, and returns partial results for a malformed
document. Requested fields are therefore read as variants, which preserve their JSON type. Other
fields are only syntax-checked, so duplicate keys or oversized numbers in them cause no errors.

Spark's parsers also stop after the first value and ignore trailing content. To detect it, the
text is parsed as the first element of an array, followed by a *sentinel* holding the text's hash.
The sentinel is the second element only if there is no trailing content.

These functions take and return SQL expressions, which are much faster to build than deeply nested
`Column` objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

_STRICT_SYNTAX_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_MAX_PARSER_LIMITS = dict.fromkeys(
    ("maxNumLen", "maxNestingDepth", "maxStringLen"), 2**31 - 1
)
_OPTIONS = ", ".join(
    f"'{key}', '{value}'"
    for key, value in (_STRICT_SYNTAX_OPTIONS | _MAX_PARSER_LIMITS).items()
)


def parse_json_object(
    df: DataFrame, output_col: str, text: str, fields: str
) -> DataFrame:
    """Add a struct of `fields` (e.g. `a: variant`); null unless `text` is exactly one JSON object."""
    schema = f"struct<{fields}, _seal: string>"
    return _parse_with_sentinel(
        df, output_col, text, schema, seal='{"_seal":"#"}', found="#._seal"
    )


def parse_json_string(df: DataFrame, output_col: str, text: str) -> DataFrame:
    """Add the decoded string; null unless `text` is exactly one JSON string."""
    return _parse_with_sentinel(df, output_col, text, "string", seal='"#"', found="#")


def parse_json_array(df: DataFrame, output_col: str, text: str) -> DataFrame:
    """Add the elements as an array of strings; null unless `text` is exactly one JSON array.

    Spark unquotes string elements, so those that could be mistaken for an object are requoted.
    They are detected by parsing again with escapes masked, which leaves no quotes inside strings.
    """
    array_kwargs = {"kind": "array<string>", "seal": '["#"]', "found": "get(#, 0)"}
    masked_text = rf"""if({text} RLIKE r'"(\s|\\[tnr])*+(\{{|\\u)',
        regexp_replace({text}, r'\\.', '_'), NULL)"""
    df = _parse_with_sentinel(df, "_elements", text, **array_kwargs)
    df = _parse_with_sentinel(df, "_unescaped", masked_text, **array_kwargs)
    requoted = r"""zip_with(_elements, coalesce(_unescaped, _elements), (element, plain) -> CASE
        WHEN startswith(plain, '{"') OR element = '{}' THEN element
        WHEN element RLIKE r'\A\s*\{' THEN btrim(to_json(array(element)), '[]')
        ELSE coalesce(element, 'null') END)"""
    return df.selectExpr(
        "* EXCEPT (_elements, _unescaped)", f"{requoted} AS {output_col}"
    )


def _parse_with_sentinel(
    df: DataFrame, output_col: str, text: str, kind: str, seal: str, found: str
) -> DataFrame:
    """Parse `text` as SQL type `kind`, using a sentinel to reject trailing content.

    `seal` is the sentinel's JSON template, of type `kind`, with `#` standing for the hash. `found`
    is the SQL expression that extracts the hash, with `#` standing for the parsed sentinel.
    """
    prefix, suffix = seal.split("#")
    candidate_text = (
        rf"if({text} RLIKE r'\A\s*\{seal[0]}', try_validate_utf8({text}), NULL)"
    )
    wrapped_text = f"concat('[', _text, ',{prefix}', xxhash64(_text), '{suffix}]')"
    sentinel_matches = (
        f"{found.replace('#', 'get(_sealed, 1)')} = string(xxhash64(_text))"
    )
    return (
        df.selectExpr("*", f"{candidate_text} AS _text")
        .selectExpr(
            "*",
            f"from_json({wrapped_text}, 'array<{kind}>', map({_OPTIONS})) AS _sealed",
        )
        .selectExpr(
            "* EXCEPT (_text, _sealed)",
            f"if({sentinel_matches}, _sealed[0], NULL) AS {output_col}",
        )
    )


def strict_cast(value: str, sql_type: str) -> str:
    """Cast a variant to `sql_type`; null if its type differs. `"1"` and `1.0` are not integers."""
    return f"if(schema_of_variant({value}) = '{sql_type}', try_cast({value} AS {sql_type}), NULL)"


def is_present(value: str) -> str:
    """Return a SQL predicate that is true if a variant is neither missing nor JSON null."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def struct_expr(**fields: str) -> str:
    return (
        "struct("
        + ", ".join(f"{value} AS {name}" for name, value in fields.items())
        + ")"
    )


def pushdown_barrier(**columns: str) -> str:
    """Select `columns` and block predicate pushdown, so later filters do not reparse the JSON."""
    return f"inline(array({struct_expr(**columns)}))"
