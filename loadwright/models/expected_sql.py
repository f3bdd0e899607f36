"""Ground truth and simple baselines for model evaluation, in plain DuckDB SQL."""

LEAD_OUTCOMES_WITH_CHANNEL_RATE_SQL = """
    WITH decided AS (
        SELECT lead_id, min(kafka_created) < '2025-01-01' AS is_training, min(person_id) AS person_id,
               bool_or(status = 'QUALIFIED') AS is_qualified
        FROM fact_leads WHERE lead_id IS NOT NULL AND kafka_created IS NOT NULL
        GROUP BY lead_id HAVING bool_or(status IN ('QUALIFIED', 'UNQUALIFIED')))
    SELECT lead_id, is_qualified,
           coalesce(avg(is_qualified::INT) FILTER (is_training) OVER (PARTITION BY source_id),
                    avg(is_qualified::INT) FILTER (is_training) OVER ()) AS baseline
    FROM decided
    LEFT JOIN (SELECT person_id, min(source_id) AS source_id FROM dim_persons GROUP BY ALL) USING (person_id)
    QUALIFY NOT is_training"""

CHURN_OUTCOMES_SQL = """
    SELECT player_id, DATE '2025-02-03' - max(table_date) FILTER (table_date < '2025-02-03') AS idle_days,
           NOT bool_or(table_date BETWEEN '2025-02-03' AND '2025-03-02') AS has_churned
    FROM fact_overview WHERE player_id IS NOT NULL GROUP BY player_id HAVING idle_days <= 28"""

PLAYER_TOTALS_SQL = """
    SELECT player_id, count(DISTINCT table_date) AS active_days, greatest(sum(rounds), 0) AS rounds,
           greatest(sum(bets_eur), 0) AS bets
    FROM fact_overview WHERE player_id IS NOT NULL GROUP BY player_id"""

FIRST_PLAYS_SQL = """
    SELECT player_id, game_id, min(table_date) < '2025-02-01' AS is_training
    FROM fact_overview WHERE player_id IS NOT NULL AND game_id IS NOT NULL GROUP BY ALL"""

ACTUAL_PLAYERS_WITH_RECENT_MEAN_SQL = """
    WITH known AS (
        SELECT setup, table_date,
               (SELECT count(DISTINCT player_id) FROM fact_overview f
                WHERE f.setup = g.setup AND f.table_date = g.table_date) AS players
        FROM (SELECT setup, unnest((SELECT list(DISTINCT table_date) FROM fact_overview)) AS table_date
              FROM (SELECT DISTINCT setup FROM fact_overview WHERE setup IS NOT NULL AND table_date < '2025-02-18')) g)
    SELECT setup, table_date AS forecast_date, players AS actual_players, baseline
    FROM (
        SELECT *, unnest(generate_series(DATE '2025-02-18', DATE '2025-03-03', INTERVAL 1 DAY))::DATE AS table_date
        FROM (SELECT setup, avg(players) FILTER (table_date BETWEEN '2025-01-21' AND '2025-02-17') AS baseline
              FROM known GROUP BY setup))
    LEFT JOIN known USING (setup, table_date)"""
