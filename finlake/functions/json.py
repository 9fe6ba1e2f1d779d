"""JSON checks on text columns, built on Spark's JSON and VARIANT functions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from finlake.functions.text import strip_ws


def is_json_object(c: Column | str) -> Column:
    """True when the text, trimmed, is one complete JSON object.

    The text is parsed as the first element of an array that closes with the text's own hash.
    Anything after a complete object would end that array early or shift the hash.
    """
    t = strip_ws(F.col(c) if isinstance(c, str) else c)
    seal = F.xxhash64(t)
    parsed = F.try_parse_json(F.concat(F.lit("["), t, F.lit(","), seal.cast("string"), F.lit("]")))
    return F.coalesce(t.startswith("{") & (F.try_variant_get(parsed, "$[1]", "long") == seal), F.lit(False))


def json_type_name(v: Column) -> Column:
    """JSON type of a VARIANT value: array, boolean, null, number, object or string."""
    schema = F.schema_of_variant(v)
    return (F.when(schema.startswith("OBJECT"), "object")
            .when(schema.startswith("ARRAY"), "array")
            .when(schema == "STRING", "string")
            .when(schema == "BOOLEAN", "boolean")
            .when(schema == "VOID", "null")
            .otherwise("number"))


def field_names(c: Column | str) -> Column:
    """Aggregate: the names of all top-level fields of JSON object texts, in one type description.

    ``names_in`` reads them from it. Texts that are no objects count as without fields.
    """
    t = strip_ws(F.col(c) if isinstance(c, str) else c)
    return F.schema_of_variant_agg(F.when(is_json_object(t), F.try_parse_json(t)))


def names_in(description: str | None) -> list[str]:
    """The field names in a result of ``field_names``."""
    struct = re.sub(r"(`(?:[^`]|``)*`)|\bOBJECT<", lambda m: m[1] or "STRUCT<", description or "")
    return DataType.fromDDL(struct).fieldNames() if struct.startswith("STRUCT<") else []


def object_fields(c: Column | str) -> Column:
    """The top-level fields of a JSON object text as map<string, variant> (NULL if not an object)."""
    t = strip_ws(F.col(c) if isinstance(c, str) else c)
    return F.try_variant_get(F.try_parse_json(t), "$", "map<string,variant>")
