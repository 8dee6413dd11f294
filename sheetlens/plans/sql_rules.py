"""SQL statements of the chart rules, used to state expected results in plain SQL.

They build the text of a query over a derived relation; the statistics they
state are those of ``sheetlens.operators.charts``.
"""

from __future__ import annotations


def histogram_sql(source: str, x: str, facet: str, bins: int = 30) -> str:
    """The shared-bin histogram rule over the relation ``source``."""
    return f"""
WITH src AS ({source}),
kept AS (SELECT {facet} AS facet, CAST({x} AS DOUBLE) AS x FROM src
         WHERE {x} IS NOT NULL AND isfinite(CAST({x} AS DOUBLE))),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM kept),
p AS (SELECT CASE WHEN hi = lo THEN 0.1 ELSE (hi - lo) / {bins - 1} END AS w,
             CASE WHEN hi = lo THEN lo - 0.05 ELSE lo - (hi - lo) / {bins - 1} / 2 END AS origin,
             CASE WHEN hi = lo THEN 1 ELSE {bins} END AS nb
      FROM b WHERE lo IS NOT NULL),
binned AS (SELECT facet, CAST(greatest(1, ceil((x - origin) / w - 1e-8)) AS INTEGER) AS bin
           FROM kept, p),
counts AS (SELECT facet, bin, count(*) AS n FROM binned GROUP BY facet, bin),
grid AS (SELECT f.facet, CAST(g.bin AS INTEGER) AS bin
         FROM (SELECT DISTINCT facet FROM kept) f, p, range(1, p.nb + 1) g(bin))
SELECT grid.facet, grid.bin, p.origin + (grid.bin - 1) * p.w AS lo,
       p.origin + (grid.bin - 1) * p.w + p.w AS hi, coalesce(counts.n, 0) AS n
FROM grid CROSS JOIN p
LEFT JOIN counts ON counts.facet IS NOT DISTINCT FROM grid.facet AND counts.bin = grid.bin
"""


def box_sql(source: str, groups: list[str], rule: str = "type7") -> str:
    """The box rule over ``source`` (columns ``groups`` and y): quartiles, whiskers, outliers."""
    g = ", ".join(groups)
    qg = ", ".join(f"q.{c}" for c in groups)
    on = " AND ".join(f"s.{c} IS NOT DISTINCT FROM q.{c}" for c in groups)
    if rule == "type7":
        quart = f"""q AS (SELECT {g}, count(*) AS n, quantile_cont(y, 0.25) AS q1,
                  quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3
                  FROM s GROUP BY {g})"""
    else:
        hon = " AND ".join(f"h.{c} IS NOT DISTINCT FROM r.{c}" for c in groups)
        hg = ", ".join(f"h.{c}" for c in groups)

        def at(h: str) -> str:
            lo = f"max(CASE WHEN r.rk = floor({h}) THEN r.y END)"
            hi = f"max(CASE WHEN r.rk = ceil({h}) THEN r.y END)"
            return f"{lo} + ({h} - floor({h})) * ({hi} - {lo})"
        quart = f"""r AS (SELECT {g}, y, row_number() OVER (PARTITION BY {g} ORDER BY y) AS rk FROM s),
        h AS (SELECT {g}, count(*) AS n,
                least(greatest(count(*) * 0.25 + 0.5, 1), count(*)) AS h1,
                least(greatest(count(*) * 0.5 + 0.5, 1), count(*)) AS h2,
                least(greatest(count(*) * 0.75 + 0.5, 1), count(*)) AS h3 FROM s GROUP BY {g}),
        q AS (SELECT {hg}, h.n, {at('h1')} AS q1, {at('h2')} AS median, {at('h3')} AS q3
              FROM h JOIN r ON {hon} GROUP BY {hg}, h.n, h.h1, h.h2, h.h3)"""
    return f"""
WITH s AS ({source}),
{quart},
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lof, q3 + 1.5 * (q3 - q1) AS hif FROM q)
SELECT {qg}, q.n,
       least(min(s.y) FILTER (WHERE s.y >= q.lof), q.q1) AS whisker_lo, q.q1, q.median, q.q3,
       greatest(max(s.y) FILTER (WHERE s.y <= q.hif), q.q3) AS whisker_hi,
       count(*) FILTER (WHERE s.y < q.lof OR s.y > q.hif) AS n_outliers
FROM f q JOIN s ON {on}
GROUP BY {qg}, q.n, q.q1, q.median, q.q3
"""


def flag_columns_sql(table: str, with_table: bool = False) -> str:
    """The flag-column rule over one table: every column with whether it can filter true/false.

    Column types come from the catalog; the values of all columns are stacked
    as text (nulls drop out) and only text columns are judged by them.
    """
    tokens = "'TRUE', 'True', 'true', 'FALSE', 'False', 'false'"
    name = f"'{table}' AS table_name, " if with_table else ""
    return f"""
SELECT {name}c.column_name AS "column",
       CASE WHEN c.data_type = 'BOOLEAN' THEN true
            WHEN c.data_type = 'VARCHAR' THEN coalesce(bool_and(v.v = '' OR v.v IN ({tokens})), true)
            ELSE false END AS is_boolean
FROM (SELECT column_name, data_type FROM information_schema.columns WHERE table_name = '{table}') c
LEFT JOIN (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {table})
           ON COLUMNS(*) INTO NAME column_name VALUE v) v ON v.column_name = c.column_name
GROUP BY c.column_name, c.data_type
"""


def table_summary_sql(table: str) -> str:
    """The shape of one table: name, row count, column count and column names in order."""
    return f"""
SELECT '{table}' AS name, (SELECT count(*) FROM {table}) AS n_rows,
       CAST(count(*) AS INTEGER) AS n_columns,
       string_agg(column_name, ', ' ORDER BY ordinal_position) AS column_names
FROM information_schema.columns WHERE table_name = '{table}'
"""
