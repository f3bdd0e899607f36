"""The lead queries restated in plain DuckDB SQL. The tests compare the two."""

from loadwright.plans.agents.expected_sql import MESSAGES, NEWEST_FIRST

ATTRIBUTES = (
    "acquisition_id, source_id, country, nationality, age_group, gender, locale"
)
KNOWN_STATUSES = "('OPEN', 'CONTACTED', 'QUALIFIED', 'UNQUALIFIED')"
TIMED = (
    "(SELECT * FROM fact_leads WHERE lead_id IS NOT NULL AND kafka_created IS NOT NULL)"
)
CHANNELS = "(SELECT person_id, min(source_id) AS source_id FROM dim_persons GROUP BY person_id)"

# Each paired message once per KPI that it counts for and per period type.
COUNTED_MESSAGES = f"""(
    SELECT *, date_trunc(period_type[6:], kafka_created)::DATE AS period_date
    FROM (
        SELECT *, unnest(['year-week', 'year-month']) AS period_type
        FROM (
            SELECT *, unnest(['count_leads_generated', CASE
                WHEN status IN {KNOWN_STATUSES} THEN 'count_leads_' || lower(status)
                WHEN status IS NOT NULL THEN 'count_unknown' END]) AS kpi_name
            FROM fact_leads LEFT JOIN dim_persons USING (person_id))
        WHERE kpi_name IS NOT NULL))"""

KPI_COUNTS = f"""
    SELECT kpi_name, count(lead_id)::VARCHAR AS kpi_value, period_type, period_date, {ATTRIBUTES}
    FROM {COUNTED_MESSAGES} GROUP BY ALL"""

KPI_MATRIX = f"""
    SELECT kpi_name, kpi_value,
  'kpiName, aggregationLevel, periodType, date, acquisitionId, sourceId, country, nationality, ageGroup, gender, locale'
           AS aggregation_level, period_type, period_date, {ATTRIBUTES}
    FROM ({KPI_COUNTS})"""

KPI_LEVELS = f"""
    SELECT aggregation_level, kpi_name, period_type, period_date,
           CASE WHEN contains(aggregation_level, 'source_id') THEN m.source_id END AS source_id,
           CASE WHEN contains(aggregation_level, 'country') THEN m.country END AS country,
           CASE WHEN contains(aggregation_level, 'age_group') THEN m.age_group END AS age_group,
           CASE WHEN contains(aggregation_level, 'gender') THEN m.gender END AS gender,
           count(lead_id) AS kpi_value
    FROM (
        SELECT *, unnest(['total', 'source_id', 'country', 'source_id, country', 'age_group, gender'])
                  AS aggregation_level
        FROM {COUNTED_MESSAGES}) m
    GROUP BY ALL"""

KPI_BY_CAMPAIGN = f"""
    SELECT 'year-' || period AS period_type, date_trunc(period, kafka_created)::DATE AS period_date, acquisition_id,
           kpi_name, count(lead_id) AS kpi_value
    FROM (SELECT * EXCLUDE (period_type, period_date), unnest(['day', 'quarter', 'year']) AS period
          FROM {COUNTED_MESSAGES} WHERE period_type = 'year-week')
    GROUP BY ALL"""

KPI_INCREMENTAL = f"""
    SELECT kpi_name, count(lead_id)::VARCHAR AS kpi_value, period_type, period_date, {ATTRIBUTES}, refreshed
    FROM (
        SELECT *, coalesce(max(kafka_created) OVER (PARTITION BY period_type, period_date) >= '2025-02-12', false)
                  AS refreshed
        FROM {COUNTED_MESSAGES})
    GROUP BY ALL"""

KPI_PERSON_CHANGE = f"""
    WITH changed AS (
        SELECT person_id FROM (
            (FROM dim_persons EXCEPT ALL FROM dim_persons_next)
            UNION (FROM dim_persons_next EXCEPT ALL FROM dim_persons)))
    SELECT kpi_name, count(lead_id)::VARCHAR AS kpi_value, period_type, period_date, {ATTRIBUTES}, refreshed
    FROM (
        SELECT *, bool_or(coalesce(person_id IN (FROM changed), false)) OVER (PARTITION BY period_type, period_date)
                  AS refreshed
        FROM {COUNTED_MESSAGES.replace("dim_persons", "dim_persons_next")})
    GROUP BY ALL"""

CURRENT_STATUS = f"""
    WITH current AS (
        SELECT status, person_id,
               date_trunc('month', min(kafka_created) OVER (PARTITION BY lead_id))::DATE AS opened_month
        FROM {TIMED}
        QUALIFY row_number() OVER (
            PARTITION BY lead_id ORDER BY kafka_created DESC, status DESC NULLS LAST, person_id DESC NULLS LAST) = 1)
    SELECT opened_month, source_id, count(*) AS leads_generated, count(*) FILTER (status = 'OPEN') AS leads_open,
           count(*) FILTER (status = 'CONTACTED') AS leads_contacted,
           count(*) FILTER (status = 'QUALIFIED') AS leads_qualified,
           count(*) FILTER (status = 'UNQUALIFIED') AS leads_unqualified,
           count(*) FILTER (status NOT IN {KNOWN_STATUSES}) AS leads_unknown,
           count(*) FILTER (status IS NULL) AS leads_without_status
    FROM current LEFT JOIN {CHANNELS} USING (person_id) GROUP BY ALL"""

WEEKLY_TREND = """
    WITH paired AS (SELECT * FROM fact_leads LEFT JOIN dim_persons USING (person_id)),
    grid AS (
        SELECT *, unnest(generate_series(DATE '2024-07-01', DATE '2025-03-03', INTERVAL 7 DAY))::DATE AS week_start
        FROM (SELECT DISTINCT source_id, country FROM paired)),
    weeks AS (
        SELECT g.source_id, g.country, week_start, count(lead_id) AS leads_generated,
               count(lead_id) FILTER (status = 'QUALIFIED') AS leads_qualified
        FROM grid g LEFT JOIN paired p ON p.source_id IS NOT DISTINCT FROM g.source_id
            AND p.country IS NOT DISTINCT FROM g.country AND date_trunc('week', kafka_created)::DATE = week_start
        GROUP BY ALL)
    SELECT *, qualified_4w / nullif(generated_4w, 0) AS qualified_rate_4w
    FROM (
        SELECT *, leads_generated - lag(leads_generated) OVER series AS generated_change,
               (sum(leads_generated) OVER (series ROWS 3 PRECEDING))::BIGINT AS generated_4w,
               (sum(leads_qualified) OVER (series ROWS 3 PRECEDING))::BIGINT AS qualified_4w
        FROM weeks WINDOW series AS (PARTITION BY source_id, country ORDER BY week_start))"""

STATUS_TRANSITIONS = f"""
    WITH moves AS (
        SELECT lead_id, lag(status) OVER history AS from_status, status AS to_status,
               (epoch_us(kafka_created) - epoch_us(lag(kafka_created) OVER history)) // 1000000 AS wait
        FROM (SELECT DISTINCT lead_id, kafka_created, status FROM {TIMED} WHERE status IS NOT NULL)
        WINDOW history AS (PARTITION BY lead_id ORDER BY kafka_created, status))
    SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT lead_id) AS leads,
           count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS transition_share,
           list_sort(list(wait))[(count(*) + 1) // 2] AS median_wait_seconds
    FROM moves WHERE from_status IS NOT NULL GROUP BY from_status, to_status"""

FUNNEL = f"""
    WITH opened AS (
        SELECT lead_id, min(person_id) AS person_id, min(kafka_created) FILTER (status = 'OPEN') AS opened_at,
               opened_at + INTERVAL 720 HOUR AS deadline
        FROM {TIMED} GROUP BY lead_id HAVING opened_at IS NOT NULL),
    contacted AS (
        SELECT *, (SELECT min(kafka_created) FROM fact_leads f WHERE f.lead_id = o.lead_id AND status = 'CONTACTED'
                   AND kafka_created BETWEEN opened_at AND deadline) AS contacted_at
        FROM opened o),
    qualified AS (
        SELECT *, (SELECT min(kafka_created) FROM fact_leads f WHERE f.lead_id = c.lead_id AND status = 'QUALIFIED'
                   AND kafka_created BETWEEN contacted_at AND deadline) AS qualified_at
        FROM contacted c)
    SELECT date_trunc('month', opened_at)::DATE AS opened_month, source_id, count(*) AS opened,
           count(contacted_at) AS contacted, count(qualified_at) AS qualified,
           count(qualified_at) / count(*) AS conversion
    FROM qualified LEFT JOIN {CHANNELS} USING (person_id) GROUP BY ALL"""

PERSON_JOIN_AUDIT = """
    SELECT date_trunc('month', kafka_created)::DATE AS month_start, count(*) AS lead_rows,
           count(*) FILTER (person_id IS NULL) AS null_person, count(person_id) FILTER (matches = 0) AS unknown_person,
           count(*) FILTER (matches = 1) AS single_match, count(*) FILTER (matches > 1) AS multiple_match,
           sum(greatest(matches, 1))::BIGINT AS joined_rows,
           count(DISTINCT person_id) FILTER (matches = 0) AS unknown_ids
    FROM (SELECT *, (SELECT count(*) FROM dim_persons p WHERE p.person_id = f.person_id) AS matches FROM fact_leads f)
    GROUP BY ALL"""

AGENT_ATTRIBUTION = f"""
    WITH states AS (
        SELECT * FROM {MESSAGES} QUALIFY row_number() OVER (PARTITION BY id, k_timestamp {NEWEST_FIRST}) = 1)
    SELECT date_trunc('month', kafka_created)::DATE AS month_start, s.id IS NOT NULL AS agent_found, s.area,
           s.status AS agent_status, count(*) AS lead_rows, count(*) FILTER (f.status = 'QUALIFIED') AS qualified_rows,
           count(DISTINCT agent_id) AS agents
    FROM fact_leads f ASOF LEFT JOIN states s ON s.id = f.agent_id AND f.kafka_created >= s.k_timestamp
    GROUP BY ALL"""
