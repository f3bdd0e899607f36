"""The round queries restated in plain DuckDB SQL. The tests compare the two."""

AS_LOADED = """
    id, round_type, bonus, round_no, total_bet AS total_credit, pay_lines, win AS debit, session_id,
    created_at, setup, created_at::DATE AS round_date, true AS is_valid"""
WITH_HEX_IDS = "* REPLACE (hex(id) AS id, hex(session_id) AS session_id)"
TYPE_FITS = "coalesce(length(round_type), 0) <= 30"
RECENT_DAYS = "(VALUES (DATE '2025-03-01'), (DATE '2025-03-02'), (DATE '2025-03-03')) AS days(round_date)"


def _reloaded_table_sql(windows: str) -> str:
    return f"""
    WITH windows AS ({windows})
    SELECT {WITH_HEX_IDS} FROM (
        SELECT * FROM staged_rounds s WHERE NOT EXISTS (
            SELECT 1 FROM windows w
            WHERE w.setup = s.setup AND s.round_date BETWEEN w.first_day AND w.last_day
              AND s.created_at BETWEEN w.opens AND w.closes)
        UNION ALL
        SELECT {AS_LOADED} FROM tenant_rounds r WHERE {TYPE_FITS} AND EXISTS (
            SELECT 1 FROM windows w WHERE w.tenant = r.tenant AND r.created_at BETWEEN w.opens AND w.closes))"""


RELOAD_RECENT = _reloaded_table_sql("""
    SELECT t.tenant, t.setup, DATE '2025-03-01' AS first_day, DATE '2025-03-03' AS last_day,
           greatest(max(s.created_at) - INTERVAL 5 MINUTE, TIMESTAMP '2025-03-01') AS opens,
           TIMESTAMP '2025-03-03 23:59:59.999' AS closes
    FROM tenants t
    LEFT JOIN staged_rounds s ON s.setup = t.setup AND s.round_date BETWEEN '2025-03-01' AND '2025-03-03'
    GROUP BY t.tenant, t.setup""")

RELOAD_RANGE = _reloaded_table_sql("""
    SELECT tenant, setup, DATE '2025-02-10' AS first_day, DATE '2025-02-20' AS last_day,
           TIMESTAMP '2025-02-10' AS opens, TIMESTAMP '2025-02-20 23:59:59.999' AS closes
    FROM tenants""")


def _reload_run_sql(number: int, run_at: str) -> str:
    """One reload: its windows, the target after it, and its log."""
    return f"""
    windows{number} AS MATERIALIZED (
        SELECT setup, greatest(max(created_at) - INTERVAL 5 MINUTE, ({run_at}::DATE - 2)::TIMESTAMP) AS opens,
               {run_at}::DATE + TIME '23:59:59.999' AS closes
        FROM tenants LEFT JOIN target{number - 1} USING (setup) GROUP BY setup),
    moves{number} AS MATERIALIZED (
        SELECT setup, created_at, created_at BETWEEN opens AND closes AS is_deleted, NULL::VARCHAR AS inserted_by
        FROM target{number - 1} JOIN windows{number} USING (setup)
        UNION ALL
        SELECT setup, created_at, false, tenant FROM own JOIN windows{number} USING (setup)
        WHERE committed_at <= {run_at} AND created_at BETWEEN opens AND closes),
    target{number} AS MATERIALIZED (SELECT setup, created_at FROM moves{number} WHERE NOT is_deleted),
    log{number} AS (
        SELECT {run_at} AS run_at, tenant, opens AS window_start, count(*) FILTER (is_deleted) AS rows_deleted,
               count(*) FILTER (inserted_by = tenant) AS rows_inserted, count(*) FILTER (NOT is_deleted) AS rows_after
        FROM tenants JOIN windows{number} USING (setup) LEFT JOIN moves{number} USING (setup) GROUP BY tenant, opens)"""


RUN_TIMES = [
    f"TIMESTAMP '2025-03-0{day} {hour}:00:00'"
    for day in (1, 2, 3)
    for hour in ("06", "18")
]

SCHEDULED_RELOADS = f"""
    WITH own AS (SELECT * FROM tenant_rounds SEMI JOIN tenants USING (tenant, setup) WHERE {TYPE_FITS}),
    target0 AS (SELECT setup, created_at FROM own WHERE false),
    {",".join(_reload_run_sql(number, run_at) for number, run_at in enumerate(RUN_TIMES, 1))}
    {" UNION ALL ".join(f"SELECT * FROM log{number}" for number in range(1, 7))}"""

UPSERT_BY_ID = f"""
    WITH newest AS (
        SELECT {AS_LOADED} FROM tenant_rounds r
        WHERE tenant IN (SELECT tenant FROM tenants) AND id IS NOT NULL AND created_at IS NOT NULL AND {TYPE_FITS}
        QUALIFY row_number() OVER (
            PARTITION BY id, created_at::DATE
            ORDER BY committed_at DESC, round_type DESC NULLS LAST, bonus DESC NULLS LAST,
                     round_no DESC NULLS LAST, total_bet DESC NULLS LAST, pay_lines DESC NULLS LAST,
                     win DESC NULLS LAST, session_id DESC NULLS LAST, created_at DESC, setup DESC NULLS LAST) = 1)
    SELECT {WITH_HEX_IDS} FROM (
        SELECT * FROM newest UNION ALL SELECT * FROM staged_rounds ANTI JOIN newest USING (id, round_date))"""

RELOAD_CHANGES = f"""
    SELECT * EXCLUDE (n), sum(n)::BIGINT AS change
    FROM (SELECT *, 1 AS n FROM ({RELOAD_RECENT}) UNION ALL SELECT {WITH_HEX_IDS}, -1 FROM staged_rounds)
    GROUP BY ALL HAVING change <> 0"""

IS_CHECKED = "setup IN (SELECT setup FROM tenants) AND round_date BETWEEN '2025-02-14' AND '2025-02-28'"

DRIFT_REPAIR = f"""
    WITH expected AS (
        SELECT * EXCLUDE (is_valid)
        FROM (SELECT {AS_LOADED} FROM tenant_rounds WHERE tenant IN (SELECT tenant FROM tenants) AND {TYPE_FITS})
        WHERE {IS_CHECKED}),
    loaded AS (SELECT * EXCLUDE (is_valid) FROM staged_rounds WHERE {IS_CHECKED}),
    drifted AS ((FROM expected EXCEPT ALL FROM loaded) UNION ALL (FROM loaded EXCEPT ALL FROM expected)),
    sound AS (FROM expected SEMI JOIN drifted USING (round_date, setup)),
    marked AS (SELECT * EXCLUDE (is_valid) FROM staged_rounds WHERE NOT is_valid)
    SELECT {WITH_HEX_IDS} FROM (
        SELECT * FROM staged_rounds ANTI JOIN drifted USING (round_date, setup)
        UNION ALL SELECT *, false FROM (FROM sound INTERSECT ALL FROM marked)
        UNION ALL SELECT *, true FROM (FROM sound EXCEPT ALL FROM marked))"""

RANGE_DELETE = """
    SELECT round_date, setup, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
           coalesce(sum(total_credit) FILTER (stays), 0) AS credit_after
    FROM (
        SELECT *, NOT coalesce(
            setup IN (SELECT setup FROM tenants) AND round_date BETWEEN '2025-02-15' AND '2025-02-24'
            AND created_at BETWEEN '2025-02-15 12:00:00' AND '2025-02-24 11:59:59.999', false) AS stays
        FROM staged_rounds)
    GROUP BY ALL"""

PARTITION_CATALOG = """
    WITH days AS (
        SELECT unnest(generate_series(DATE '2025-02-01', DATE '2025-03-06', INTERVAL 1 DAY))::DATE AS day
        UNION SELECT round_date FROM staged_rounds)
    SELECT 'round_' || strftime(day, '%Y%m%d') AS partition_name, day AS partition_start, day + 1 AS partition_end,
           (SELECT count(*) FROM staged_rounds WHERE round_date = day) AS row_count,
           day BETWEEN '2025-03-01' AND '2025-03-03' AS executable_auto,
           day BETWEEN '2025-02-08' AND '2025-02-20' AS executable_range
    FROM days"""

WATERMARKS = f"""
    SELECT *, max(partition_watermark) OVER (PARTITION BY tenant) AS tenant_watermark
    FROM (
        SELECT t.tenant, t.setup, days.round_date, count(s.round_date) AS row_count,
               max(s.created_at) AS last_created_at,
               coalesce(max(s.created_at) - INTERVAL 5 MINUTE, TIMESTAMP '2025-02-01') AS partition_watermark
        FROM tenants t JOIN {RECENT_DAYS} ON true
        LEFT JOIN staged_rounds s ON s.setup = t.setup AND s.round_date = days.round_date
        GROUP BY t.tenant, t.setup, days.round_date)"""

RELOAD_PLAN = f"""
    WITH plan AS (
        SELECT tenant, setup, round_date, tenant_watermark AS start_created_at,
               TIMESTAMP '2025-03-03 23:59:59.999' AS end_created_at
        FROM ({WATERMARKS}) WHERE round_date >= tenant_watermark::DATE)
    SELECT *,
        (SELECT count(*) FROM staged_rounds s WHERE s.setup = p.setup AND s.round_date = p.round_date
            AND s.created_at BETWEEN start_created_at AND end_created_at) AS rows_to_delete,
        (SELECT count(*) FROM tenant_rounds r WHERE r.tenant = p.tenant AND r.created_at::DATE = p.round_date
            AND r.created_at BETWEEN start_created_at AND end_created_at AND {TYPE_FITS}) AS rows_to_insert
    FROM plan p"""

SOURCE_VALIDATION = """
    WITH flagged AS (
        SELECT r.tenant, t.tenant IS NULL AS unlisted_tenant, id IS NULL AS null_id,
               created_at IS NULL AS null_created_at, r.setup IS NULL AS null_setup,
               coalesce(r.setup <> t.setup, false) AS foreign_setup,
               coalesce(length(round_type) > 30, false) AS long_type,
               coalesce(created_at >= '2025-03-04', false) AS future_created_at,
               unlisted_tenant OR null_id OR null_created_at OR null_setup OR foreign_setup OR long_type
                   OR future_created_at AS "any"
        FROM tenant_rounds r LEFT JOIN tenants t ON t.tenant = r.tenant)
    SELECT tenant, rule_name, count(*) AS rows_checked, count(*) FILTER (broken) AS violations
    FROM (UNPIVOT flagged ON COLUMNS(* EXCLUDE (tenant)) INTO NAME rule_name VALUE broken)
    GROUP BY ALL"""

DUPLICATE_IDS = """
    SELECT hex(id) AS id, round_date, count(*) AS copies, count(DISTINCT s) AS versions,
           count(DISTINCT setup) AS setups, coalesce(sum(total_credit) - max(total_credit), 0) AS surplus_credit
    FROM staged_rounds s WHERE id IS NOT NULL GROUP BY s.id, round_date HAVING count(*) > 1"""

RECONCILIATION = """
    WITH source AS (
        SELECT created_at::DATE AS day, setup, count(*) AS n, sum(total_bet) AS credit, sum(win) AS debit
        FROM tenant_rounds GROUP BY ALL),
    staged AS (
        SELECT round_date AS day, setup, count(*) AS n, sum(total_credit) AS credit, sum(debit) AS debit
        FROM staged_rounds GROUP BY ALL)
    SELECT coalesce(a.day, b.day) AS round_date, coalesce(a.setup, b.setup) AS setup,
           coalesce(a.n, 0) AS source_rows, coalesce(b.n, 0) AS staged_rows,
           coalesce(a.credit, 0) AS source_credit, coalesce(b.credit, 0) AS staged_credit,
           coalesce(a.debit, 0) AS source_debit, coalesce(b.debit, 0) AS staged_debit,
           source_rows = staged_rows AND source_credit = staged_credit AND source_debit = staged_debit AS in_sync
    FROM source a FULL JOIN staged b ON a.day IS NOT DISTINCT FROM b.day AND a.setup IS NOT DISTINCT FROM b.setup"""

ROW_DIFFERENCES = f"""
    SELECT {WITH_HEX_IDS} FROM (
        SELECT * EXCLUDE (round_date, is_valid, side),
               count(*) FILTER (side = 'source') AS source_copies, count(*) FILTER (side = 'staged') AS staged_copies
        FROM (
            SELECT {AS_LOADED}, 'source' AS side FROM tenant_rounds
            WHERE created_at >= (SELECT min(round_date) FROM staged_rounds)
            UNION ALL SELECT *, 'staged' FROM staged_rounds)
        GROUP BY ALL)
    WHERE source_copies <> staged_copies"""

LOOKBACK_LOSS = """
    SELECT tenant, lookback_minutes, count(*) AS row_count, count(*) FILTER (late) AS late_rows,
           coalesce(sum(total_bet) FILTER (late), 0) AS late_bet, late_rows / row_count AS late_share,
           floor(max(delay) / 1e6)::BIGINT AS max_delay_seconds
    FROM (
        SELECT *, delay > lookback_minutes::BIGINT * 60000000 AS late
        FROM (SELECT *, epoch_us(committed_at) - epoch_us(created_at) AS delay,
                     unnest([5, 60, 1440]) AS lookback_minutes
              FROM tenant_rounds WHERE created_at IS NOT NULL))
    GROUP BY tenant, lookback_minutes"""

SEQUENCE_GAPS = """
    SELECT tenant, hex(session_id) AS session_id, before + 1 AS gap_start, n - 1 AS gap_end,
           n - before - 1 AS missing_rounds
    FROM (
        SELECT tenant, session_id, round_no::BIGINT AS n,
               lag(round_no::BIGINT) OVER (PARTITION BY tenant, session_id ORDER BY round_no) AS before
        FROM tenant_rounds WHERE session_id IS NOT NULL AND round_no IS NOT NULL)
    WHERE n - before > 1"""

SESSION_SUMMARY = """
    SELECT tenant, hex(session_id) AS session_id, count(*) AS rounds, count(DISTINCT id) AS distinct_rounds,
           count(*) FILTER (bonus) AS bonus_rounds, min(created_at) AS started_at, max(created_at) AS ended_at,
           (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS duration_seconds,
           coalesce(sum(total_bet), 0) AS credits, coalesce(sum(win), 0) AS debits, credits - debits AS ggr,
           rounds = 1 AS is_bounce
    FROM tenant_rounds r WHERE session_id IS NOT NULL GROUP BY tenant, r.session_id"""

DAILY_OVERVIEW = """
    WITH sessions AS (
        SELECT round_date, setup, session_id, count(*) AS n, sum(total_credit) AS credit, sum(debit) AS debit,
               (epoch_us(max(created_at)) - epoch_us(min(created_at))) // 1000000 AS seconds
        FROM staged_rounds WHERE is_valid GROUP BY ALL)
    SELECT round_date, setup, count(session_id) AS played_sessions, count(session_id) FILTER (n = 1) AS bounce_sessions,
           coalesce(sum(seconds) FILTER (session_id IS NOT NULL), 0)::BIGINT AS sessions_duration,
           sum(n)::BIGINT AS rounds, coalesce(sum(credit), 0) AS credits, coalesce(sum(debit), 0) AS debits,
           credits - debits AS ggr
    FROM sessions GROUP BY round_date, setup"""

RUNNING_NET = """
    WITH instants AS (
        SELECT tenant, hex(session_id) AS session_id, created_at, count(*) AS rounds,
               coalesce(sum(win), 0) - coalesce(sum(total_bet), 0) AS net
        FROM tenant_rounds WHERE session_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL),
    running AS (
        SELECT *, sum(net) OVER (PARTITION BY tenant, session_id ORDER BY created_at) AS running_net FROM instants)
    SELECT *, greatest(max(running_net) OVER (PARTITION BY tenant, session_id ORDER BY created_at), 0) - running_net
              AS drawdown
    FROM running"""

SORTED_STAKES = """
    SELECT tenant, measure_name, list(amount ORDER BY amount) AS amounts
    FROM (UNPIVOT tenant_rounds ON total_bet, win INTO NAME measure_name VALUE amount) GROUP BY ALL"""

EXACT_SESSION_SIZES = """
    SELECT round_date, session_id, sum(rounds) OVER (PARTITION BY round_date) AS day_rounds, rounds
    FROM (
        SELECT created_at::DATE AS round_date, hex(session_id) AS session_id, count(*) AS rounds
        FROM tenant_rounds WHERE session_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL)"""
