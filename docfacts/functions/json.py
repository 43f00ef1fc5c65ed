"""JSON expressions over Spark's VARIANT type.

Parsing a payload once into a VARIANT keeps the exact JSON type of every
value (string, integer, decimal, boolean, object, array, null), which the
record rules depend on: a flag must be JSON ``true``/``false``, not the text
"true"; a count may be an integer or a string of digits.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_SCALAR_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(.*\)|BOOLEAN)$"
# A number outside strings, after whatever comes before it.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_INTEGER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT)$"


def parse(c: Column) -> Column:
    """Parse JSON text into a VARIANT; invalid JSON or null gives null.

    Of a key that an object repeats, the last value counts. Spark takes that
    rule from the session, so it is set there.
    """
    session = SparkSession.getActiveSession()
    if session is not None:
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(c)


def vtype(v: Column) -> Column:
    """The JSON type name of a VARIANT: 'OBJECT<...>', 'ARRAY<...>', 'STRING', 'VOID' for JSON null."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("ARRAY"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """A member of a JSON object as a VARIANT; null when missing."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def element(v: Column, index: int) -> Column:
    return F.try_variant_get(v, f"$[{index}]", "variant")


def as_array(v: Column) -> Column:
    """A JSON array as ARRAY<VARIANT>; null for anything else."""
    return F.when(is_array(v), F.try_variant_get(v, "$", "array<variant>"))


def element_text(text: Column, index: int | Column) -> Column:
    """The JSON text of one element of the JSON array ``text``."""
    return F.get(F.from_json(text, "array<string>"), index)


def text_of(obj: Column, text: Column, name: str, objects_as_json: bool = False) -> Column:
    """A member of an object: a string as is, a number or boolean as its JSON text; null otherwise.

    ``text`` is the object's own JSON text, read again for numbers only: a
    VARIANT does not tell 2025.0 from 2025. There numbers are first put into
    quotes, as Spark's JSON functions would write 1.50 as 1.5. With
    ``objects_as_json`` nested objects and arrays give their JSON text too.
    """
    v = field(obj, name)
    t = vtype(v)
    written = F.from_json(F.regexp_replace(text, _NEXT_NUMBER, r'$1"$2"'), f"`{name}` string")[name]
    expr = F.when(t == "STRING", F.try_variant_get(v, "$", "string")).when(
        t.rlike(_SCALAR_TYPES), F.coalesce(written, F.to_json(v)))
    if objects_as_json:
        expr = expr.when(t.startswith("OBJECT") | t.startswith("ARRAY"), F.to_json(v))
    return expr


def integer_of(v: Column) -> Column:
    """A JSON integer, or a string of decimal digits, as INT; null otherwise."""
    t = vtype(v)
    return (F.when(t.rlike(_INTEGER_TYPES), F.try_variant_get(v, "$", "int"))
            .when((t == "STRING") & F.try_variant_get(v, "$", "string").rlike(r"^[0-9]+\z"),
                  F.try_variant_get(v, "$", "string").try_cast("int")))


def boolean_of(v: Column) -> Column:
    """JSON true or false; null for anything else, the text "true" included."""
    return F.when(vtype(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
