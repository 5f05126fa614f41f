"""Column expressions that validate raw feed lines as strict JSON and read typed fields.

A captured line is valid when its whole value, apart from surrounding white space, is
exactly one JSON value: double-quoted strings and keys, no raw control characters inside
strings, no comments and nothing after the value.  The literals ``NaN``, ``Infinity`` and
``-Infinity`` are accepted as numbers, and a repeated object key keeps its last value.

Everything here is a built-in Spark expression, so validation runs inside the JVM:

* The line is wrapped as ``[<line>\\n,"<end marker>"]`` and parsed once into a VARIANT.
  Spark's parser stops after the first value, so text after the line's own value breaks
  the wrapper, and a wrapper with anything but the line and the marker is rejected.
* Lines that fail only because of ``NaN``/``Infinity`` tokens get a second parse in which
  those tokens are swapped for rare float literals (they stay numbers, never strings);
  string fields read from such lines are mapped back.  Only failed lines pay for it.
* Field types come from the VARIANT itself, so ``"id_str": 1`` is not a string and
  ``"text": null`` is not text.

The parse must see ``spark.sql.variant.allowDuplicateKeys=true``; see :func:`enable_json_rules`.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Closing element appended to every wrapped line; a line that ends its own array early
# would have to repeat this exact string to be mistaken for valid.
END_MARKER = "§end-of-captured-line§"

# Float literals standing in for NaN / Infinity during the second parse.  They parse as
# doubles, so a field holding one is "a number", exactly as NaN and Infinity are.
NAN_STAND_IN = "9.0909090909090909091E-303"
INF_STAND_IN = "9.0909090909090909092E-303"

# Bare NaN / Infinity / -Infinity tokens: not glued to word characters, dots or signs.
_NAN_TOKEN = r"(?<![0-9A-Za-z_.+\-])NaN(?![0-9A-Za-z_.])"
_INF_TOKEN = r"(?<![0-9A-Za-z_.+])(-?)Infinity(?![0-9A-Za-z_.])"

# Integer kinds as reported by schema_of_variant.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def enable_json_rules(spark: SparkSession) -> None:
    """Let a repeated key keep its last value when lines are parsed, as JSON readers do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _wrap(value: Column) -> Column:
    return F.concat(F.lit("["), value, F.lit('\n,"' + END_MARKER + '"]'))


def strict_wrapped(value: Column) -> Column:
    """VARIANT of the wrapped line, or NULL when the wrapper does not parse."""
    return F.try_parse_json(_wrap(value))


def lenient_wrapped(value: Column) -> Column:
    """Second parse with NaN / Infinity tokens replaced by float stand-ins."""
    swapped = F.regexp_replace(value, _NAN_TOKEN, NAN_STAND_IN)
    swapped = F.regexp_replace(swapped, _INF_TOKEN, "$1" + INF_STAND_IN)
    return F.try_parse_json(_wrap(swapped))


def wrapped_is_valid(wrapped: Column) -> Column:
    """True when a wrapped parse holds exactly the line's value followed by the marker."""
    return F.coalesce(
        wrapped.isNotNull()
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(END_MARKER))
        & F.variant_get(wrapped, "$[2]", "variant").isNull(),
        F.lit(False),
    )


def restore_tokens(s: Column) -> Column:
    """Undo the NaN / Infinity stand-ins inside a string read from a lenient parse."""
    return F.replace(F.replace(s, F.lit(NAN_STAND_IN), F.lit("NaN")),
                     F.lit(INF_STAND_IN), F.lit("Infinity"))


def json_type(doc: Column, path: str) -> Column:
    """Type name of the JSON value at ``path`` ('STRING', 'BIGINT', 'OBJECT<...>', ...)."""
    return F.schema_of_variant(F.variant_get(doc, path, "variant"))


def has_key(doc: Column, path: str) -> Column:
    """True when the key exists, whatever its value (JSON null included)."""
    return F.variant_get(doc, path, "variant").isNotNull()


def is_object(doc: Column, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON object (a cast to a struct succeeds)."""
    probe = "struct<`§probe§`:int>"
    target = doc if path == "$" else F.variant_get(doc, path, "variant")
    return F.try_variant_get(target, "$", probe).isNotNull()


def string_at(doc: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL (numbers are not cast)."""
    value = F.variant_get(doc, path, "variant")
    return F.when(F.schema_of_variant(value) == F.lit("STRING"),
                  F.variant_get(value, "$", "string"))


def integer_at(doc: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer that fits a BIGINT, else NULL."""
    value = F.variant_get(doc, path, "variant")
    return F.when(F.schema_of_variant(value).isin(*_INTEGER_TYPES),
                  F.try_variant_get(value, "$", "bigint"))
