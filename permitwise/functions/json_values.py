"""Strict JSON reading of submitted text, and typed access to the parsed fields.

Bodies and replies are parsed by the standard JSON grammar plus the literals
``NaN``, ``Infinity`` and ``-Infinity``, with the last of repeated keys
winning. Spark's own JSON functions differ on exactly these points (they
accept trailing text or single quotes, reject ``NaN`` or duplicate keys), so
parsing runs as an Arrow UDF around the standard-library
parser. The UDF only validates and flattens; every rule applied to the values
afterwards is a Spark column expression.

A parsed object becomes ``map<string, array<string>>``: each key maps to
``[type, text]`` where type is one of string, number, bool, null, array,
object and text is the value's plain text form (``True`` for JSON true,
``1.0`` for the number 1.0, null for JSON null).
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Texts that are unpacked at once.
SLICE_ROWS = 256

FIELDS_TYPE = T.MapType(T.StringType(), T.ArrayType(T.StringType()))

OBJECT_RESULT = T.StructType(
    [
        T.StructField("reason", T.StringType()),
        T.StructField("n_keys", T.IntegerType()),
        T.StructField("fields", T.StringType()),
    ]
)

ITEMS_RESULT = T.StructType(
    [
        T.StructField("tier", T.IntegerType()),
        T.StructField("items", T.StringType()),
    ]
)

ITEMS_TYPE = T.ArrayType(T.ArrayType(T.StringType()))


def _type_of(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "bool"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def text_form(v):
    """The plain text of a JSON value, as ``str()`` renders it; null stays null."""
    if v is None:
        return None
    return v if isinstance(v, str) else str(v)


def _loads(text):
    try:
        return True, json.loads(text)
    except (ValueError, RecursionError):
        return False, None


def _flatten(obj: dict) -> str:
    return json.dumps({k: [_type_of(v), text_form(v)] for k, v in obj.items()})


def read_object(text, brace_fallback: bool = False, blank_is_empty: bool = True):
    """(reason, n_keys, fields) for one text; reason is None for a valid object."""
    if text is None or (blank_is_empty and not text.strip()):
        return "empty", None, None
    ok, value = _loads(text)
    if not ok and brace_fallback:
        start, end = text.find("{"), text.rfind("}")
        if start != -1 and end > start:
            ok, value = _loads(text[start : end + 1])
    if not ok:
        return "invalid_json", None, None
    if not isinstance(value, dict):
        return "not_object", None, None
    return None, len(value), _flatten(value)


def read_items(text):
    """(tier, items) for a reviewer reply: tier 1 whole-text array, tier 2 bracketed span.

    Items are the object elements in order as ``[id, status, description,
    rationale]`` text forms. Returns tier None when neither tier yields an
    array; the pattern tier is applied afterwards in Spark.
    """
    if text is None:
        return None, None
    ok, value = _loads(text)
    tier = 1
    if not ok:
        start, end = text.find("["), text.rfind("]")
        if start != -1 and end > start:
            ok, value = _loads(text[start : end + 1])
            tier = 2
    if not ok or not isinstance(value, list):
        return None, None
    items = [
        [text_form(e.get("id")), text_form(e.get("status")), text_form(e.get("description")), text_form(e.get("rationale"))]
        for e in value
        if isinstance(e, dict)
    ]
    return tier, json.dumps(items)


def read_in_slices(texts: pa.Array, read: Callable[[str | None], tuple], result: T.StructType) -> pa.Array:
    """The results of ``read`` as structs. Few texts at a time are unpacked, since a batch may hold very long ones."""
    fields = to_arrow_schema(result)
    parts = [pa.array([], pa.struct(fields))]
    for at in range(0, len(texts), SLICE_ROWS):
        columns = zip(*map(read, texts.slice(at, SLICE_ROWS).to_pylist()))
        parts.append(pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=list(fields)))
    return pa.concat_arrays(parts)


@F.arrow_udf(OBJECT_RESULT)
def parse_object_udf(texts: pa.Array) -> pa.Array:
    return read_in_slices(texts, read_object, OBJECT_RESULT)


# Keeps filters on the parsed columns above the parse, which would else run again for them.
parse_object_udf = parse_object_udf.asNondeterministic()


@F.arrow_udf(OBJECT_RESULT)
def parse_reply_object_udf(texts: pa.Array) -> pa.Array:
    return read_in_slices(texts, lambda t: read_object(t, brace_fallback=True, blank_is_empty=False), OBJECT_RESULT)


@F.arrow_udf(ITEMS_RESULT)
def parse_items_udf(texts: pa.Array) -> pa.Array:
    return read_in_slices(texts, read_items, ITEMS_RESULT)


parse_items_udf = parse_items_udf.asNondeterministic()  # for the same reason


def parsed_fields(json_text: Column) -> Column:
    return F.from_json(json_text, FIELDS_TYPE)


def parsed_items(json_text: Column) -> Column:
    return F.from_json(json_text, ITEMS_TYPE)


# Typed access to one key of a parsed object (null when the key is absent).
def entry(fields: Column, key) -> Column:
    return F.try_element_at(fields, F.lit(key) if isinstance(key, str) else key)


def vtype(fields: Column, key: str) -> Column:
    return F.try_element_at(entry(fields, key), F.lit(1))


def vtext(fields: Column, key: str) -> Column:
    return F.try_element_at(entry(fields, key), F.lit(2))


def present(fields: Column, key: str) -> Column:
    """Key present with a non-null value (JSON null counts as absent)."""
    return F.coalesce(vtype(fields, key) != "null", F.lit(False))


def string_value(fields: Column, key: str) -> Column:
    return F.when(vtype(fields, key) == "string", vtext(fields, key))


TRUTHY = ["Y", "TRUE", "1", "YES"]


def score_flag(fields: Column, key: str) -> Column:
    """Scoring dialect: bool as is; text 1 iff trimmed upper-cased is Y/TRUE/1/YES; number 1 iff non-zero.

    NaN counts as missing (0); absent or null is 0; a non-empty list or
    object counts as set.
    """
    from permitwise.functions.text import strip_ends

    t, x = vtype(fields, key), vtext(fields, key)
    num = x.try_cast("double")
    return (
        F.when(t == "bool", (x == "True").cast("int"))
        .when(t == "string", F.upper(strip_ends(x)).isin(TRUTHY).cast("int"))
        .when(t == "number", F.when(F.isnan(num), 0).otherwise((num != 0).cast("int")))
        .when(t == "array", (x != "[]").cast("int"))
        .when(t == "object", (x != "{}").cast("int"))
        .otherwise(0)
    )


def tag_flag(fields: Column, key: str) -> Column:
    """Rule-tag dialect: JSON true, or text form (untrimmed, upper-cased) in Y/TRUE/1/YES."""
    return F.coalesce(present(fields, key) & F.upper(vtext(fields, key)).isin(TRUTHY), F.lit(False))


def extract_flag(fields: Column, key: str) -> Column:
    """Extraction dialect: null or empty text → null; bool kept; text trimmed upper in Y/TRUE/1/YES; number non-zero."""
    from permitwise.functions.text import strip_ends

    t, x = vtype(fields, key), vtext(fields, key)
    num = x.try_cast("double")
    return (
        F.when(t == "bool", x == "True")
        .when((t == "string") & (x == ""), F.lit(None).cast("boolean"))
        .when(t == "string", F.upper(strip_ends(x)).isin(TRUTHY))
        .when(t == "number", F.when(F.isnan(num), F.lit(True)).otherwise(num != 0))
        .when(t.isin("array", "object"), ~x.isin("[]", "{}"))
    )


def money_value(fields: Column, key: str = "estimatedvalueofwork") -> Column:
    """Number or currency text → double: drop ``$`` and commas, strip ends, parse; else null."""
    from permitwise.functions.text import coerce_money_text

    t, x = vtype(fields, key), vtext(fields, key)
    return F.when(present(fields, key) & ~((t == "string") & (x == "")), coerce_money_text(x))
