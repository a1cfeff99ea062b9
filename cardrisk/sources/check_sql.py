"""DuckDB SQL for the shared views, used by tests to check the Spark jobs.

The tables are registered as views under their own names. ``WITH_HISTORY``
defines ``raw`` (NaN read as NULL), ``L_counted`` / ``L`` (latest delivery per
unambiguous txn_id) and ``T`` (history minus held-out ids); query SQL appends
its own CTEs and final SELECT.
"""

from cardrisk.functions.columns import NUMERIC_INPUTS, TXN_COLUMNS


def _raw_select() -> str:
    cols = []
    for c in TXN_COLUMNS:
        if c in NUMERIC_INPUTS:
            cols.append(f'CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END AS "{c}"')
        else:
            cols.append(f'"{c}"')
    return "SELECT " + ", ".join(cols) + " FROM card_txns"


WITH_HISTORY = f"""
WITH raw AS ({_raw_select()}),
ranked AS (
  SELECT *, max(ingest_ts) OVER (PARTITION BY txn_id) AS mx_ts, count(*) OVER (PARTITION BY txn_id) AS n_rows
  FROM raw),
top_rows AS (SELECT DISTINCT * EXCLUDE (mx_ts) FROM ranked WHERE ingest_ts = mx_ts),
L_counted AS (
  SELECT * FROM top_rows
  WHERE txn_id IN (SELECT txn_id FROM top_rows GROUP BY txn_id HAVING count(*) = 1)),
L AS (SELECT * EXCLUDE (n_rows) FROM L_counted),
T AS (SELECT * FROM L WHERE txn_id NOT IN (SELECT txn_id FROM model_scores WHERE split IN ('val', 'test'))),
splits AS (
  SELECT txn_id, max(split) AS split FROM model_scores WHERE split IN ('val', 'test') GROUP BY txn_id),
scored AS (
  SELECT s.txn_id, s.model_version, s.split, s.probability, s.scored_at, L.Class AS label
  FROM (SELECT *, row_number() OVER (PARTITION BY txn_id, model_version
                                     ORDER BY scored_at DESC, probability DESC NULLS LAST, split DESC NULLS LAST) AS rn
        FROM model_scores) s
  JOIN L ON L.txn_id = s.txn_id
  WHERE s.rn = 1 AND s.probability IS NOT NULL AND L.Class IS NOT NULL)
"""
