"""JSON text as typed columns, with the JSON type of every value kept visible.

Raw deliveries carry JSON text whose values sometimes have the wrong type
(a number sent as text, an id sent as a number).  Parsing into Spark's
``VARIANT`` keeps the original JSON type of each value, so a value can be
accepted or rejected by its type before it is cast, all in JVM expressions.

JSON kinds used here: ``null`` (a JSON null), ``integer``, ``number``
(non-integer), ``string``, ``boolean``, ``object``, ``array``; a missing key
gives SQL null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: Column | str) -> Column:
    """The JSON text as a variant; null when the text is not valid JSON."""
    return F.try_parse_json(_c(text))


def is_blank(text: Column | str) -> Column:
    """Empty or white space only (null counts as blank)."""
    return F.coalesce(_c(text).rlike(r"^\s*$"), F.lit(True))


def is_single_object(text: Column | str, doc: Column | None = None) -> Column:
    """True when the text is exactly one JSON object, surrounding white space aside.

    The variant parser accepts trailing text after the first value, so the text is
    also put into an array, alone and before one more value: the array must have
    one element and then two.  Text that closes the array itself gives equal counts.
    ``doc`` is the already parsed variant of the text, when there is one.
    """
    t = _c(text)
    object_start = F.regexp_replace(t, r"^\s+", "").startswith("{")
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]"))) == 2
    one_value = alone & followed
    parsed = F.schema_of_variant(parse(t) if doc is None else doc).startswith("OBJECT")
    return F.coalesce(object_start & one_value & parsed, F.lit(False))


# Variant type names (their leading word) and the JSON kind they come from.
_KINDS = {
    "VOID": "null",
    "BIGINT": "integer",
    "INT": "integer",
    "SMALLINT": "integer",
    "TINYINT": "integer",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "FLOAT": "number",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
}


def _kind_of_schema(schema: Column) -> Column:
    # integer tokens parse as BIGINT; only integers beyond 64 bits become wide
    # decimals (a fraction such as 250.0 loses its scale but stays narrow)
    wide_integer = schema.rlike(r"^DECIMAL\((19|[2-9]\d|\d{3,}),0\)$")
    kind_map = F.create_map(*[F.lit(x) for kv in _KINDS.items() for x in kv])
    base = F.element_at(kind_map, F.regexp_extract(schema, r"^[A-Z]+", 0))
    return F.when(wide_integer, F.lit("integer")).otherwise(F.coalesce(base, F.when(schema.isNotNull(), F.lit("other"))))


def kind(value: Column) -> Column:
    """JSON kind of a variant value; SQL null when the value is absent."""
    return _kind_of_schema(F.schema_of_variant(value))


def field(doc: Column, name: str) -> Column:
    """The variant value of a top-level key (SQL null when absent)."""
    return F.variant_get(doc, f"$['{name}']", "variant")


def field_kind(doc: Column, name: str) -> Column:
    return kind(field(doc, name))


def _number_text(text: Column, name: str, v: Column) -> Column:
    """A number as it stands in the JSON text (``12.50``, ``1e3``), which its parsed value loses.

    The first number after the key is taken if it has the parsed value; a nested
    object may hold the same key.
    """
    written = F.regexp_extract(text, rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    same = written.try_cast("double") == F.try_variant_get(v, "$", "double")
    return F.when(same, written).otherwise(F.try_variant_get(v, "$", "string"))


def _typed(text: Column, name: str, v: Column, k: Column, dtype: DataType, text_from: tuple[str, ...]) -> Column:
    if isinstance(dtype, LongType):
        return F.when(k == "integer", F.try_variant_get(v, "$", "bigint"))
    if isinstance(dtype, DoubleType):
        return F.when(k.isin("integer", "number"), F.try_variant_get(v, "$", "double"))
    if isinstance(dtype, StringType):
        as_text = F.when(k == "number", _number_text(text, name, v)).otherwise(F.try_variant_get(v, "$", "string"))
        return F.when(k.isin(*text_from), as_text)
    raise TypeError(f"unsupported field type {dtype}")


def with_fields(df, doc: str, names: list[str], prefix: str = "_f"):
    """Add, per key, its variant value ``<prefix>v_<name>`` and JSON kind ``<prefix>k_<name>``.

    Values and kinds are computed once in their own projection; expressions
    that use them refer to these columns instead of repeating the lookups,
    which keeps generated code small.
    """
    values = df.withColumns({f"{prefix}v_{n}": field(F.col(doc), n) for n in names})
    return values.withColumns({f"{prefix}k_{n}": kind(F.col(f"{prefix}v_{n}")) for n in names})


def typed_from(text: str, name: str, dtype: DataType, text_from: tuple[str, ...], prefix: str = "_f") -> Column:
    """A key's value as ``dtype``, over the columns added by ``with_fields``; a value of another JSON kind gives null.

    * 64-bit integer fields take only JSON integers.
    * Double fields take JSON integers and numbers.
    * String fields take strings and, as they stand in the column ``text``, values
      of the kinds in ``text_from``.
    """
    return _typed(F.col(text), name, F.col(f"{prefix}v_{name}"), F.col(f"{prefix}k_{name}"), dtype, text_from)


def typed_fields(text: str, doc: Column, schema: StructType, text_from: tuple[str, ...]) -> list[Column]:
    """All fields of ``schema`` from a JSON text and its variant, named and typed like ``typed_from``."""
    return [
        _typed(F.col(text), f.name, field(doc, f.name), field_kind(doc, f.name), f.dataType, text_from).alias(f.name)
        for f in schema.fields
    ]
