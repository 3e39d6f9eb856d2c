"""Typing JSON records held as VARIANT against a declared Spark schema.

A page body is parsed once with ``try_parse_json``. Records are then read member by
member from the variant, so every rule of the declared schema can be applied on the
original JSON types rather than on values a lenient decoder already coerced:

* a value of another JSON type than declared reads as null (and is ``wrong_type``);
* a date-time must be ISO-8601 with a zone and name a real instant;
* metric values are exact decimals (``DECIMAL(38,18)``, rounded half-up past 18
  places), null when the number has more than 20 integer digits (``overflow``);
* absent members (no key) and null members are told apart, for ``required`` rules.

Everything here builds Catalyst expressions; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.functions.time import parse_instant

# Names that this module adds to a body. A private-use character keeps them apart from a body's own.
_OWN = "\ue000"
# A variant holds numbers in exponent notation, or of more than 38 digits, as doubles. Such
# literals are wrapped in an object with one member before parsing, and keep their text. The
# pattern goes from one to the next over everything between, strings as a whole.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_WHOLE = r"(?:0|[1-9]\d*+)"
_LONG = (rf"-?+(?:{_WHOLE}(?:\.\d++)?+[eE][+-]?+\d++|(?=[\d.]{{38}}){_WHOLE}(?:\.\d++)?+)(?![\d.eE])")
_LONG_NUMBER = rf'(?s)\G((?:[^"\d-]++|{_STRING}|(?!{_LONG})-?+\d++(?:\.\d++)?+)*+)({_LONG})'


def parse_body(body: Column) -> Column:
    """A JSON text as a variant; null when it isn't valid JSON or more text follows it.

    Of repeated member names the last counts (see :func:`adtide.session.use_json_rules`).
    """
    kept = F.regexp_replace(body, _LONG_NUMBER, f'$1{{"{_OWN}":"$2"}}')
    # The parser ignores what follows a value, but then it doesn't get to the last member.
    whole = F.try_parse_json(F.concat(F.lit('{"body":'), kept, F.lit(f',"{_OWN}":1}}')))
    return F.when(F.try_variant_get(whole, f"$.{_OWN}", "int") == 1, F.try_variant_get(whole, "$.body", "variant"))


def json_text(v: Column) -> Column:
    """A variant as JSON text, with long numbers as they were written."""
    return F.regexp_replace(F.to_json(v), rf'\{{"{_OWN}":"([^"]*)"\}}', "$1")


def member(v: Column, name: str) -> Column:
    """A member of a JSON object as a variant: SQL null when absent, variant null when null."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def object_type(names: Sequence[str]) -> str:
    """Type that reads some members of a JSON object at once (see :func:`is_object`)."""
    return f"struct<{', '.join(f'`{n}`: variant' for n in (*names, _OWN))}>"


def is_object(read: Column) -> Column:
    """Whether a value read as an :func:`object_type` is one, and no long number."""
    return read.isNotNull() & read[_OWN].isNull()


# JSON type by the first two letters of ``schema_of_variant`` (``DECIMAL(5,2)``, ``ARRAY<...>``).
_KIND_OF_SCHEMA = {
    "VO": "null", "ST": "string", "BO": "boolean", "BI": "integer", "IN": "integer", "SM": "integer",
    "TI": "integer", "DE": "number", "DO": "number", "FL": "number", "OB": "object", "AR": "array",
}


def kind(v: Column) -> Column:
    """JSON type of a variant value.

    One of 'null', 'string', 'integer', 'number', 'boolean', 'object', 'array';
    SQL null when the value is absent. ``v`` is evaluated once.
    """
    schema = F.replace(F.schema_of_variant(v), F.lit(f"OBJECT<`{_OWN}`"), F.lit("DECIMAL"))
    kinds = F.create_map(*[F.lit(x) for pair in _KIND_OF_SCHEMA.items() for x in pair])
    return kinds[F.substring(schema, 1, 2)]


def _not(*kinds: str) -> list[str]:
    """The present JSON kinds other than ``kinds``."""
    return [k for k in ("string", "integer", "number", "boolean", "object", "array")
            if k not in kinds]


def elements(v: Column) -> Column:
    """Elements of a JSON array as ``array<variant>``; null when not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_text(v: Column) -> Column:
    """The string of a JSON string value (null for any other type)."""
    return F.try_variant_get(v, "$", "string")


def exact_decimal(v: Column) -> Column:
    """Exact DECIMAL(38,18) of a JSON number; null when it does not fit 20 integer digits."""
    return _decimal(v, "decimal(38,18)")


def _decimal(v: Column, t: str) -> Column:
    written = F.try_variant_get(v, f"$.{_OWN}", "string")
    return F.coalesce(F.try_variant_get(v, "$", t), written.try_cast(t))


def typed(v: Column, t: T.DataType, k: Column | None = None) -> Column:
    """The value of ``v`` as declared type ``t``; null when absent, null or of another type.

    Free-form (variant) members are kept whole as JSON text.
    """
    k = kind(v) if k is None else k
    if isinstance(t, T.StringType):
        return F.when(k == "string", as_text(v))
    if isinstance(t, T.LongType):
        return F.when(k == "integer", F.try_variant_get(v, "$", "bigint"))
    if isinstance(t, T.IntegerType):
        return F.when(k == "integer", F.try_variant_get(v, "$", "int"))
    if isinstance(t, T.DecimalType):
        return F.when(k.isin("integer", "number"), _decimal(v, t.simpleString()))
    if isinstance(t, T.BooleanType):
        return F.when(k == "boolean", F.try_variant_get(v, "$", "boolean"))
    if isinstance(t, T.TimestampType):
        return F.when(k == "string", parse_instant(as_text(v)))
    if isinstance(t, T.VariantType):
        return F.when(k.isin(*_not()), json_text(v))
    if isinstance(t, T.StructType):
        return F.when(k == "object", F.struct(*[
            typed(member(v, f.name), f.dataType).alias(f.name) for f in t.fields]))
    if isinstance(t, T.ArrayType):
        return F.when(k == "array", F.transform(elements(v),
                                                lambda e: typed(e, t.elementType)))
    raise TypeError(f"no JSON typing rule for {t}")


def _any(cols: list[Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(c, F.lit(False))
    return out


def wrong_type(v: Column, t: T.DataType, k: Column | None = None) -> Column:
    """True when ``v`` or anything declared inside it has another JSON type than declared."""
    k = kind(v) if k is None else k
    if isinstance(t, (T.StringType, T.TimestampType)):
        return k.isin(*_not("string"))
    if isinstance(t, (T.LongType, T.IntegerType)):
        return k.isin(*_not("integer"))
    if isinstance(t, T.DecimalType):
        return k.isin(*_not("integer", "number"))
    if isinstance(t, T.BooleanType):
        return k.isin(*_not("boolean"))
    if isinstance(t, T.VariantType):
        return F.lit(False)
    if isinstance(t, T.StructType):
        inner = _any([wrong_type(member(v, f.name), f.dataType) for f in t.fields])
        return k.isin(*_not("object")) | inner
    if isinstance(t, T.ArrayType):
        inner = F.coalesce(F.exists(elements(v), lambda e: wrong_type(e, t.elementType)),
                           F.lit(False))
        return k.isin(*_not("array")) | inner
    raise TypeError(f"no JSON typing rule for {t}")


def bad_datetime(v: Column, t: T.DataType, k: Column | None = None) -> Column:
    """True when a declared date-time string in ``v`` is not a valid zoned ISO-8601 instant."""
    k = kind(v) if k is None else k
    if isinstance(t, T.TimestampType):
        return (k == "string") & parse_instant(as_text(v)).isNull()
    if isinstance(t, T.StructType):
        nested = [f for f in t.fields if _has_datetime(f.dataType)]
        return (k == "object") & _any([bad_datetime(member(v, f.name), f.dataType)
                                       for f in nested])
    if isinstance(t, T.ArrayType) and _has_datetime(t.elementType):
        return (k == "array") & F.coalesce(
            F.exists(elements(v), lambda e: bad_datetime(e, t.elementType)), F.lit(False))
    return F.lit(False)


def _has_datetime(t: T.DataType) -> bool:
    if isinstance(t, T.TimestampType):
        return True
    if isinstance(t, T.StructType):
        return any(_has_datetime(f.dataType) for f in t.fields)
    if isinstance(t, T.ArrayType):
        return _has_datetime(t.elementType)
    return False


def conformed(v: Column, t: T.DataType) -> Column:
    """``v`` as a variant holding exactly the declared members, values otherwise unchanged.

    Undeclared members are removed at every declared nesting level (objects and array
    elements); absent declared members become JSON null. No value is coerced, and
    free-form members are kept whole.
    """
    k = kind(v)
    if isinstance(t, T.StructType):
        inner = F.struct(*[_conformed_member(v, f) for f in t.fields])
        return F.when(k == "object", F.to_variant_object(inner)).otherwise(v)
    if isinstance(t, T.ArrayType) and isinstance(t.elementType, (T.StructType, T.ArrayType)):
        items = F.transform(elements(v), lambda e: conformed(e, t.elementType))
        return F.when(k == "array", F.to_variant_object(items)).otherwise(v)
    return v


def _conformed_member(v: Column, f: T.StructField) -> Column:
    m = member(v, f.name)
    filled = F.coalesce(conformed(m, f.dataType), F.parse_json(F.lit("null")))
    return filled.alias(f.name)


def object_keys(v: Column) -> Column:
    """Member names of a JSON object (null when not an object)."""
    return F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
