"""The activity queries restated in plain DuckDB SQL. The tests compare the two."""

ALL_DAYS = "unnest(generate_series(DATE '2024-09-01', DATE '2025-03-03', INTERVAL 1 DAY))::DATE"
MONTHLY = "(SELECT *, date_trunc('month', table_date)::DATE AS month_start FROM fact_overview)"


def sum_euros_sql(column: str) -> str:
    return f"coalesce(sum({column}), 0)::DECIMAL(28, 2)"


MISSING_DAYS = f"""
    WITH days AS (
        SELECT *, (SELECT count(*) FROM fact_overview f WHERE f.table_date = d.table_date) AS row_count
        FROM (SELECT {ALL_DAYS} AS table_date) d),
    runs AS (SELECT *, count(*) FILTER (row_count > 0) OVER (ORDER BY table_date) AS run FROM days)
    SELECT table_date, strftime(table_date, '%Y%m%d')::INT AS day_key,
           strftime(table_date, 'fact_overview_%Y%m%d') AS table_name, strftime(table_date, '%Y%m') AS file_month,
           row_count, row_count = 0 AS is_missing,
           CASE WHEN row_count = 0 THEN count(*) FILTER (row_count = 0) OVER (PARTITION BY run) ELSE 0 END::INT
               AS missing_run
    FROM runs"""

MEASURE_AUDIT = """
    SELECT strftime(table_date, '%Y%m') AS file_month, count(*) AS row_count,
           count(*) FILTER (ggr + wins <> bets) AS ggr_mismatch,
           count(*) FILTER (ggr_eur + wins_eur <> bets_eur) AS ggr_eur_mismatch,
           count(bets) FILTER (bets_eur IS NULL) AS eur_missing,
           count(*) FILTER (bounce_sessions > played_sessions) AS bounce_over_played,
           count(*) FILTER (is_cash = is_demo) AS mode_conflict, count(*) - count(DISTINCT f) AS repeated_rows
    FROM fact_overview f GROUP BY ALL"""

LATE_ROWS = f"""
    SELECT strftime(table_date, '%Y%m') AS file_month, strftime(played_on, '%Y%m') AS activity_month,
           count(*) AS row_count, count(*) FILTER (table_date - played_on > 5) AS late_rows,
           max(table_date - played_on)::INT AS max_lag_days, {sum_euros_sql("bets_eur")} AS bets
    FROM (
        SELECT *, CASE WHEN regexp_full_match(rounds_date_id::VARCHAR, '[0-9]{{8}}')
                       THEN try_strptime(rounds_date_id::VARCHAR, '%Y%m%d')::DATE END AS played_on
        FROM fact_overview)
    GROUP BY ALL"""

MONTHLY_ROLLUP = f"""
    SELECT CASE grouping(month_start, setup, site_id)
               WHEN 0 THEN 'site' WHEN 1 THEN 'setup' WHEN 3 THEN 'month' ELSE 'total' END AS rollup_level,
           month_start, setup, site_id, count(DISTINCT player_id) AS players,
           coalesce(sum(rounds), 0)::BIGINT AS rounds,
           {sum_euros_sql("bets_eur")} AS bets, {sum_euros_sql("wins_eur")} AS wins, {sum_euros_sql("ggr_eur")} AS ggr,
           coalesce(sum(ggr_eur), 0)::DOUBLE / nullif(sum(bets_eur), 0)::DOUBLE AS hold_rate
    FROM {MONTHLY} WHERE is_cash GROUP BY ROLLUP (month_start, setup, site_id) HAVING count(*) > 0"""

TOP_GAMES = f"""
    WITH ranked AS (
        SELECT *, (row_number() OVER (PARTITION BY month_start, site_id ORDER BY ggr DESC, game_id))::INT AS game_rank
        FROM (SELECT month_start, site_id, game_id, {sum_euros_sql("ggr_eur")} AS ggr, count(DISTINCT player_id) AS players
              FROM {MONTHLY} WHERE is_cash AND site_id IS NOT NULL AND game_id IS NOT NULL GROUP BY ALL))
    SELECT r.month_start, r.site_id, r.game_rank, r.game_id, r.ggr, r.players, p.game_rank AS previous_rank
    FROM ranked r LEFT JOIN ranked p
        ON p.site_id = r.site_id AND p.game_id = r.game_id AND p.month_start = r.month_start - INTERVAL 1 MONTH
    WHERE r.game_rank <= 10"""

RETENTION = f"""
    WITH cohorts AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_players
        FROM (SELECT player_id, min(month_start) AS cohort_month
              FROM {MONTHLY} WHERE player_id IS NOT NULL GROUP BY ALL))
    SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since, cohort_players,
           count(DISTINCT player_id) AS active_players, count(DISTINCT player_id) / cohort_players AS retention,
           {sum_euros_sql("ggr_eur")} AS ggr
    FROM {MONTHLY} JOIN cohorts USING (player_id) GROUP BY cohort_month, months_since, cohort_players"""

ROLLING_ACTIVES = f"""
    WITH played AS (
        SELECT DISTINCT setup, player_id, table_date FROM fact_overview
        WHERE setup IS NOT NULL AND player_id IS NOT NULL)
    SELECT g.setup, activity_date, count(DISTINCT player_id) FILTER (table_date = activity_date) AS players_1d,
           count(DISTINCT player_id) FILTER (table_date > activity_date - 7) AS players_7d,
           count(DISTINCT player_id) AS players_30d
    FROM (SELECT setup, {ALL_DAYS} AS activity_date FROM (SELECT DISTINCT setup FROM played)) g
    LEFT JOIN played p ON p.setup = g.setup AND table_date BETWEEN activity_date - 29 AND activity_date
    GROUP BY ALL"""

EXACT_PLAYERS = """
    SELECT period_type, period_date, site_id, count(*) AS row_count, count(DISTINCT player_id) AS players
    FROM (
        SELECT *, unnest(['day', 'week', 'month', 'all']) AS period_type,
               unnest([table_date, date_trunc('week', table_date), date_trunc('month', table_date), NULL])::DATE
                   AS period_date
        FROM fact_overview WHERE player_id IS NOT NULL AND site_id IS NOT NULL)
    GROUP BY period_type, period_date, ROLLUP (site_id)"""

STALE_MONTHS = f"""
    SELECT strftime(table_date, '%Y%m') AS file_month, count(DISTINCT table_date)::INT AS days_loaded,
           (day(last_day(min(table_date))) - days_loaded)::INT AS days_missing, count(*) AS row_count,
           count(DISTINCT player_id) AS players,
           {sum_euros_sql("bets_eur")} AS bets, {sum_euros_sql("wins_eur")} AS wins, {sum_euros_sql("ggr_eur")} AS ggr,
           max(table_date) > '2025-01-20' AS was_stale
    FROM fact_overview WHERE table_date BETWEEN '2024-09-01' AND '2025-03-31' GROUP BY file_month"""

MISSING_EUROS = f"""
    WITH rates AS (
        SELECT currency_id, table_date,
               (sum(bets_eur) * 100000000)::HUGEINT // (sum(bets) * 100)::HUGEINT * 0.000001 AS rate
        FROM fact_overview WHERE is_cash AND bets > 0 AND bets_eur > 0 GROUP BY ALL)
    SELECT month_start, currency_id, count(*) AS missing_rows, count(*) FILTER (rate IS NULL) AS unvalued_rows,
           coalesce(sum(m.bets * rate), 0)::DECIMAL(38, 2) AS bets,
           coalesce(sum(m.wins * rate), 0)::DECIMAL(38, 2) AS wins,
           coalesce(sum(m.ggr * rate), 0)::DECIMAL(38, 2) AS ggr
    FROM {MONTHLY} m ASOF LEFT JOIN rates USING (currency_id, table_date)
    WHERE is_cash AND m.bets IS NOT NULL AND bets_eur IS NULL GROUP BY ALL"""
