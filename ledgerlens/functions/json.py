"""JSON metadata as Spark variants: field access, text access and containment.

Metadata is parsed once per row with ``try_parse_json``; unparsable text
gives null instead of failing the job.  Repeated object keys keep their last
value, which needs ``spark.sql.variant.allowDuplicateKeys`` (see
``ledgerlens.session.enable_json_last_key_wins``).  Containment patterns are
compiled into one ``Column`` predicate, evaluated inside the JVM.  Numbers are
compared and indexed by one plain notation, whatever their size and spelling.
"""

from __future__ import annotations

import json
from decimal import Decimal
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.columns import let

NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def parse(doc: str | Column) -> Column:
    """Parse JSON text into a variant; null for null or unparsable text.

    The parser stops at the end of a document, so the text is parsed as the
    first of two array elements: then text behind it is an error too.
    """
    c = F.col(doc) if isinstance(doc, str) else doc
    element = lambda both, i: F.try_variant_get(both, f"$[{i}]", "variant")
    return let(
        F.try_parse_json(F.concat(F.lit("["), c, F.lit(",0]"))),
        lambda both: F.when(element(both, 1).isNotNull() & element(both, 2).isNull(), element(both, 0)),
    )


def key_path(*keys: str) -> str:
    """A variant path selecting nested object keys; keys stand in it as they are, in the quotes they don't hold."""
    if any('"' in k and "'" in k for k in keys):
        raise ValueError("a key with both kinds of quotes can't stand in a path")
    return "$" + "".join(f"['{k}']" if '"' in k else f'["{k}"]' for k in keys)


def field(v: Column, *keys: str) -> Column:
    """The value at nested object keys as a variant (JSON null stays a JSON null)."""
    return F.try_variant_get(v, key_path(*keys), "variant")


def field_json(v: Column, *keys: str) -> Column:
    """The value at nested keys as compact JSON text: strings keep their quotes, null is 'null'."""
    return F.to_json(field(v, *keys))


def field_text(v: Column, *keys: str) -> Column:
    """The value at nested keys as plain text: strings without quotes, JSON null as SQL null.

    Objects and arrays give their JSON text.
    """
    value = field(v, *keys)
    kind = F.schema_of_variant(value)
    container = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    return (
        F.when(F.is_variant_null(value), F.lit(None).cast("string"))
        .when(container, F.to_json(value))
        .otherwise(F.try_variant_get(value, "$", "string"))
    )


def _plain_number(text: Column) -> Column:
    """A double's text (``-1.5E-11``, ``120.0``) in plain notation without trailing zeros."""
    digits = F.regexp_replace(text, r"^-|\.|E.*$", "")
    power = F.coalesce(F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int"), F.lit(0))
    point = F.length(F.regexp_extract(text, r"^-?(\d+)", 1)) + power
    placed = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= F.length(digits), F.concat(F.rpad(digits, point, "0"), F.lit(".")))
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits))))
    )
    short = F.rtrim(F.rtrim(placed, F.lit("0")), F.lit("."))
    return F.when(text.startswith("-") & (short != "0"), F.concat(F.lit("-"), short)).otherwise(short)


def compact_leaf(v: str | Column) -> Column:
    """A scalar variant as compact JSON text, numbers without trailing zeros (``1e2`` prints ``100``)."""
    text = F.to_json(F.col(v) if isinstance(v, str) else v)
    # Only doubles print an exponent or end in ".0"; strings start with a quote.
    return let(text, lambda t: F.when(t.rlike(r"^-?\d.*(E|\.0$)"), _plain_number(t)).otherwise(t))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(kind: Column) -> Column:
    return kind.isin(*NUMERIC_KINDS) | kind.startswith("DECIMAL")


def contains(v: Column, pattern: Any) -> Column:
    """Structural containment of ``pattern`` in the variant ``v``, matching from the root.

    An object pattern needs an object holding every pattern key with a
    containing value; an array pattern needs an array in which each pattern
    element is contained by some element (order and repeats ignored); a
    scalar needs the same JSON type and an equal value, so 99 does not match
    "99".  Empty object or array patterns match any object or array.
    The result is never null.
    """
    if isinstance(pattern, dict):
        # Key access on anything but an object is null, so only an empty
        # pattern needs to look at the value's kind.
        cond = _kind(v).startswith("OBJECT") if not pattern else F.lit(True)
        for key, sub in pattern.items():
            cond = cond & contains(F.try_variant_get(v, key_path(key), "variant"), sub)
    elif isinstance(pattern, list):
        elements = F.try_variant_get(v, "$", "array<variant>")
        cond = elements.isNotNull()
        for sub in pattern:
            cond = cond & F.exists(elements, _element_contains(sub))
    elif pattern is None:
        cond = F.is_variant_null(v)
    elif isinstance(pattern, bool):
        cond = (_kind(v) == "BOOLEAN") & (F.try_variant_get(v, "$", "boolean") == F.lit(pattern))
    elif isinstance(pattern, (int, float, Decimal)):
        cond = _is_number(_kind(v)) & (compact_leaf(v) == compact_leaf(F.parse_json(F.lit(str(pattern)))))
    elif isinstance(pattern, str):
        cond = (_kind(v) == "STRING") & (F.try_variant_get(v, "$", "string") == F.lit(pattern))
    else:
        raise TypeError(f"unsupported JSON pattern element: {pattern!r}")
    return F.coalesce(cond, F.lit(False))


def document_contains(doc: str | Column, pattern: Any) -> Column:
    """``contains`` for JSON text, which is parsed once; false for null or unparsable text."""
    return let(parse(doc), lambda v: contains(v, pattern))


def _element_contains(sub: Any):
    def check(element: Column) -> Column:
        return contains(element, sub)

    return check


def pattern_leaves(pattern: Any, path: str = "") -> list[tuple[str, str]]:
    """The (path, JSON value) leaves of a pattern, array positions omitted and numbers as they are spelled."""
    if isinstance(pattern, dict):
        out = []
        for key, sub in pattern.items():
            out.extend(pattern_leaves(sub, f"{path}.{key}" if path else key))
        return out
    if isinstance(pattern, list):
        out = []
        for sub in pattern:
            out.extend(pattern_leaves(sub, path))
        return out
    if isinstance(pattern, (int, float, Decimal)) and not isinstance(pattern, bool):
        return [(path, str(pattern))]
    return [(path, json.dumps(pattern, separators=(",", ":"), ensure_ascii=False))]
