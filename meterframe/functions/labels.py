"""Label-map column functions.

A series is a metric name plus a ``map<string,string>`` of labels.  Maps
cannot be compared, hashed or used in ``distinct``, so anything that needs a
label set as a key uses :func:`labels_json`: compact JSON with keys sorted by
code point and non-ASCII text left unescaped.  It parses back to the same map.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterframe.functions.floats import integral_or_float_text, let

LABEL_MAP = "map<string,string>"
NAME_LABEL = "__name__"

# Attribute key prefixes that exporters attach for their own bookkeeping;
# they are dropped before attributes become labels.
SYSTEM_ATTRIBUTE_PREFIXES = ("telemetry.sdk.", "otel.scope.", "otel.library.")


def _col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def parse_labels(text: Column | str) -> Column:
    """JSON object text to a label map; anything that is not an object of
    strings gives null rather than an error."""
    return F.from_json(_col(text), LABEL_MAP)


def sorted_labels(m: Column | str) -> Column:
    """The same map with its entries ordered by key (code-point order)."""
    return F.map_from_entries(F.array_sort(F.map_entries(_col(m))))


def labels_json(m: Column | str) -> Column:
    """Canonical JSON text of a label map: compact, keys in code-point order,
    non-ASCII unescaped; ``{}`` for an empty map."""
    return F.to_json(sorted_labels(m))


def with_name_label(m: Column | str, name: Column | str, override: bool = False) -> Column:
    """Add ``__name__`` to a label map.

    With ``override=False`` a stored ``__name__`` label wins; with
    ``override=True`` the given name replaces it.
    """
    m = _col(m)
    name = _col(name)
    rest = F.map_filter(m, lambda k, v: k != F.lit(NAME_LABEL))
    stored = m.getItem(NAME_LABEL)
    value = name if override else F.coalesce(stored, name)
    return F.map_concat(rest, F.create_map(F.lit(NAME_LABEL), value))


def public_labels(m: Column | str) -> Column:
    """Drop private labels: keys starting with ``_``, except ``__name__``."""
    return F.map_filter(_col(m), lambda k, v: (~k.startswith("_")) | (k == F.lit(NAME_LABEL)))


def contains_labels(m: Column | str, wanted: Mapping[str, str] | None) -> Column:
    """True when the map holds every given pair with an equal value (exact
    text; more labels allowed).  No pairs matches every map."""
    m = _col(m)
    cond = F.lit(True)
    for k, v in (wanted or {}).items():
        cond = cond & F.coalesce(m.getItem(k) == F.lit(v), F.lit(False))
    return cond


def group_labels_json(m: Column | str, by: list[str] | tuple[str, ...], name: Column | str | None = None) -> Column:
    """Group label text for an aggregation ``by (...)``.

    Each ``by`` label takes its value from the map (missing counts as ``''``;
    ``__name__`` means the metric name) and empty values are left out.
    """
    m = _col(m)
    entries = []
    for k in sorted(by):
        if k == NAME_LABEL and name is not None:
            v = F.coalesce(_col(name), F.lit(""))
        else:
            v = F.coalesce(m.getItem(k), F.lit(""))
        entries.append(F.struct(F.lit(k).alias("key"), v.alias("value")))
    if not entries:
        return F.lit("{}")
    arr = F.filter(F.array(*entries), lambda e: e["value"] != F.lit(""))
    return F.to_json(F.map_from_entries(arr))


# ---------------------------------------------------------------- attributes

def attribute_text(value: Column) -> Column:
    """Text of an attribute value struct (string, bool, int, double fields).

    The first set field wins: string as is, bool as ``true``/``false``, int
    as decimal digits, an integral double as integer digits and any other
    double as Python prints it; ``''`` when nothing is set.
    """
    int_text = value["int_value"].try_cast("decimal(38,0)").cast("string")
    return (
        F.when(value.isNull(), F.lit(""))
        .when(value["string_value"].isNotNull(), value["string_value"])
        .when(value["bool_value"].isNotNull(), F.when(value["bool_value"], F.lit("true")).otherwise(F.lit("false")))
        .when(value["int_value"].isNotNull(), F.coalesce(int_text, value["int_value"]))
        .when(value["double_value"].isNotNull(), integral_or_float_text(value["double_value"]))
        .otherwise(F.lit(""))
    )


def keep_attribute(key: Column) -> Column:
    """False for exporter bookkeeping keys (case-sensitive prefixes)."""
    cond = F.lit(True)
    for p in SYSTEM_ATTRIBUTE_PREFIXES:
        cond = cond & ~key.startswith(p)
    return cond


def normalize_key(key: Column) -> Column:
    """Label key of an attribute key: every ``.`` becomes ``_``."""
    return F.translate(key, ".", "_")


def entries_to_labels(entries: Column) -> Column:
    """Label map of a list of key and value entries; the last entry of a
    repeated key wins."""
    def last_of_each_key(entries: Column) -> Column:
        # Keep an entry only when no later entry has the same key.
        indexed = F.transform(entries, lambda e, i: F.struct(e.alias("e"), i.alias("i")))
        return F.filter(
            indexed,
            lambda x: ~F.exists(
                F.filter(entries, lambda y, j: j > x["i"]),
                lambda y: y["key"] == x["e"]["key"],
            ),
        )

    return F.map_from_entries(F.transform(let(entries, last_of_each_key), lambda x: x["e"]))


def attributes_to_labels(attrs: Column) -> Column:
    """Attribute list (``array<struct<key, value>>``) to a label map.

    Bookkeeping keys are dropped, keys normalized, values turned to text and
    empty texts dropped.  When several entries share a normalized key, the
    last remaining one wins.
    """
    cleaned = F.transform(
        F.filter(F.coalesce(attrs, F.array()), lambda kv: kv["key"].isNotNull() & keep_attribute(kv["key"])),
        lambda kv: F.struct(normalize_key(kv["key"]).alias("key"), attribute_text(kv["value"]).alias("value")),
    )
    return entries_to_labels(F.filter(cleaned, lambda e: e["value"] != F.lit("")))


def merge_resource_labels(point: Column, resource: Column) -> Column:
    """Point labels plus resource labels; the resource wins a conflict."""
    return F.map_zip_with(point, resource, lambda k, p, r: F.coalesce(r, p))
