"""Shared DuckDB SQL fragments for the checking SQL kept beside each report.

The checking SQL restates what a report returns in a different form (plain
range joins, per-group ordering) so tests can compare the two.
"""

from __future__ import annotations


def canon(col: str) -> str:
    """Canonical label JSON of a JSON-object text column (keys sorted)."""
    return (
        "to_json(map_from_entries(list_sort(map_entries("
        f"json_transform({col}, '\"MAP(VARCHAR, VARCHAR)\"')))))"
    )


def label(col: str, key: str) -> str:
    """Value of one label of a JSON-object text column, or NULL."""
    return f"json_transform({col}, '\"MAP(VARCHAR, VARCHAR)\"')['{key}']"


def group_json(col: str, key: str) -> str:
    """``{"key":"value"}`` for a one-label group, ``{}`` for the '' group."""
    v = f"coalesce({label(col, key)}, '')"
    return (
        f"CASE WHEN {v} = '' THEN '{{}}' "
        f"ELSE to_json(map_from_entries([struct_pack(key := '{key}', value := {v})])) END"
    )


def us(ts: str) -> str:
    """Epoch microseconds of a UTC timestamp literal."""
    return f"epoch_us(TIMESTAMPTZ '{ts}+00')"


def bounds(col: str = "explicit_bounds") -> str:
    return f"CAST({col} AS DOUBLE[])"


def counts(col: str = "bucket_counts") -> str:
    return f"CAST({col} AS BIGINT[])"


def rate_cte(samples: str, start: str, end: str, step: int, lookback: int, keys: str = "series_id",
             rate: bool = True) -> str:
    """CTEs ``steps``, ``present`` and ``per_series(keys, g, value)``: the
    windowed counter increase (or rate) of every present series at every step
    as a plain range join of steps to samples ``(keys, us, v)``."""
    k_max = f"(({us(end)} - {us(start)}) // {step * 1_000_000})"
    L = lookback * 1_000_000
    div = f" / {lookback}" if rate else ""
    key_list = [k.strip() for k in keys.split(",")]
    on = " AND ".join(f"x.{k} = p.{k}" for k in key_list)
    pk = ", ".join(f"p.{k}" for k in key_list)
    return f"""
steps AS (
  SELECT {us(start)} + k * {step * 1_000_000} AS g FROM range(0, {k_max} + 1) t(k)
), present AS (
  SELECT DISTINCT {keys} FROM {samples}
  WHERE us BETWEEN {us(start)} - {L} AND {us(end)}
), win AS (
  SELECT {pk}, s.g, x.us, x.v,
         lag(x.v) OVER (PARTITION BY {pk}, s.g ORDER BY x.us, x.v) AS pv
  FROM present p CROSS JOIN steps s
  LEFT JOIN {samples} x ON {on} AND x.us BETWEEN s.g - {L} AND s.g
), agg AS (
  SELECT {keys}, g, count(us) AS n,
         arg_min(v, (us, v)) AS v1, min(us) AS t1, arg_max(v, (us, v)) AS vn, max(us) AS tn,
         sum(CASE WHEN NOT isnan(v) AND NOT isnan(pv) AND v < pv THEN pv ELSE 0 END) AS drops
  FROM win GROUP BY {keys}, g
), calc AS (
  SELECT *, vn - v1 + drops AS raw, (tn - t1) / 1e6 AS span FROM agg
), calc2 AS (
  SELECT *, span / (n - 1) AS gap, (t1 - (g - {L})) / 1e6 AS head0, (g - tn) / 1e6 AS tail0 FROM calc
), calc3 AS (
  SELECT *, CASE WHEN head0 >= 1.1 * gap THEN gap / 2 ELSE head0 END AS head1,
            CASE WHEN tail0 >= 1.1 * gap THEN gap / 2 ELSE tail0 END AS tail FROM calc2
), per_series AS (
  SELECT {keys}, g,
    CASE WHEN n < 2 THEN 0.0
         WHEN raw = 0 OR span <= 0 THEN raw
         ELSE raw * (span + (CASE WHEN raw > 0 AND v1 >= 0 THEN least(head1, span * v1 / raw) ELSE head1 END)
                     + tail) / span
    END{div} AS value
  FROM calc3
)"""
