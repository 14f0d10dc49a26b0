"""The walk over an address-suggestion payload.

A payload is JSON text ``{"result": [poi, ...], ...}``.  Its elements are
walked in order and each is classified:

* ``end`` -- the element ends the walk; it and every later element give
  nothing.  That happens when it is not an object, when ``displayname``,
  ``address`` or ``oldaddr`` is missing or not a string when it is reached
  (they are checked in that order), or when all three pass but it has no
  ``area`` key (an ``area`` of JSON null is fine);
* ``skip`` -- a checked field holds CR or LF; checking stops there, so a
  later missing field is never seen;
* ``keep`` -- everything else.

Types are read from a variant (``try_parse_json``), which tells a missing
field from a null one and a string from a number.  The text of each element
comes from the payload itself (``from_json`` into an array of strings), so
field order, unknown fields and number forms survive as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CHECKED_FIELDS = ("displayname", "address", "oldaddr")


def payload_of(param: Column) -> Column:
    """The map value under the exact key ``json_str``; NULL when absent."""
    return F.try_element_at(param, F.lit("json_str"))


def is_one_value(payload: Column) -> Column:
    """Whether nothing follows the first JSON value; the parsers below ignore what does.

    Only counts values, without building any.
    """
    return F.json_array_length(F.concat(F.lit("["), payload, F.lit(",0]"))) == 2


def parsed_payload(payload: Column) -> Column:
    """The payload as a variant; NULL when it is not JSON or an object in it repeats a key."""
    return F.try_parse_json(payload)


def repeats_keys(payload: Column) -> Column:
    """Whether a payload that can't be parsed as a variant is strict JSON all the same."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(payload, "result string, _corrupt_record string", strict)["_corrupt_record"].isNull()


def element_of_text(text: Column) -> Column:
    """An element's checked fields and area as a variant, from its text; of a repeated key the last value counts."""
    names = (*CHECKED_FIELDS, "area")
    fields = F.from_json(text, ", ".join(f"{name} variant" for name in names))
    present = F.map_filter(
        F.create_map(*[c for name in names for c in (F.lit(name), fields[name])]), lambda _, value: value.isNotNull()
    )
    return F.to_variant_object(present)


def result_elements(parsed: Column) -> Column:
    """``result`` as an array of variants; NULL when missing or not an array."""
    return F.try_variant_get(parsed, "$.result", "array<variant>")


def result_texts(payload: Column) -> Column:
    """``result`` as an array of the elements' own JSON texts (NULL for JSON null)."""
    return F.from_json(payload, "result array<string>").getField("result")


def _member(e: Column, name: str) -> Column:
    return F.variant_get(e, f"$.{name}", "variant")


def _field_text(v: Column) -> Column:
    """The field's text when it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def element_fields(e: Column) -> Column:
    """The checked fields of one element as text (NULL unless a string) and whether it has ``area``."""
    return F.struct(
        *[_field_text(_member(e, name)).alias(name) for name in CHECKED_FIELDS],
        _member(e, "area").isNotNull().alias("has_area"),
    )


def classify_fields(f: Column) -> Column:
    """'keep', 'skip' or 'end' from an element's extracted fields."""
    out = None
    for name in CHECKED_FIELDS:
        text = f.getField(name)
        out = F.when(text.isNull(), F.lit("end")) if out is None else out.when(text.isNull(), F.lit("end"))
        out = out.when(text.rlike("[\r\n]"), F.lit("skip"))
    return out.when(~f.getField("has_area"), F.lit("end")).otherwise(F.lit("keep"))


def classify(e: Column) -> Column:
    """'keep', 'skip' or 'end' for one element, by the rules in the module text."""
    return classify_fields(element_fields(e))


def statuses(elements: Column) -> Column:
    """Statuses of all elements: fields are extracted once per element, then classified."""
    return F.transform(F.transform(elements, element_fields), classify_fields)


def walk_end(status_array: Column) -> Column:
    """0-based position of the element ending the walk; NULL when none does."""
    p = F.array_position(status_array, "end")
    return F.when(p > F.lit(0), (p - F.lit(1)).cast("int"))


def area_member(e: Column) -> Column:
    """The element's ``area`` as a variant (SQL NULL when missing)."""
    return _member(e, "area")


def area_text(area: Column, kind: Column) -> Column:
    """``area`` as the catalog key writes it, given the variant and its type name.

    Integers in decimal, strings as themselves, JSON null as ``None``,
    booleans as ``True``/``False``; other values as their JSON text.
    """
    return (
        F.when(kind == F.lit("VOID"), F.lit("None"))
        .when(kind == F.lit("BOOLEAN"), F.when(F.variant_get(area, "$", "boolean"), F.lit("True")).otherwise(F.lit("False")))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.to_json(area))
        .otherwise(F.try_variant_get(area, "$", "string"))
    )


def catalog_key(area_str: Column, e: Column) -> Column:
    """``POI_<area>_<displayname>``, the display name decoded and untrimmed."""
    return F.concat(F.lit("POI_"), area_str, F.lit("_"), F.variant_get(e, "$.displayname", "string"))
