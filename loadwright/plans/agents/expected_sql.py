"""The agent queries restated in plain DuckDB SQL. The tests compare the two."""

TIME_FORMAT = "'%Y-%m-%d %H:%M:%S.%g'"
MESSAGE_TIME = f"""
    CASE WHEN strftime(try_strptime(k_timestamp, {TIME_FORMAT}), {TIME_FORMAT}) = k_timestamp
         THEN try_strptime(k_timestamp, {TIME_FORMAT})::TIMESTAMP END"""
READABLE = f"""(
    SELECT *, k_timestamp::DATE AS date_start
    FROM (SELECT * REPLACE ({MESSAGE_TIME} AS k_timestamp) FROM raw_sales_agent)
    WHERE id IS NOT NULL AND k_timestamp IS NOT NULL)"""
MESSAGES = f"(SELECT DISTINCT * FROM {READABLE})"
NEWEST_FIRST = (
    "ORDER BY k_timestamp DESC, kafka_offset DESC, k_partition DESC, kafka_topic DESC"
)
LAST_OF_DAY = f"""(
    SELECT * FROM {READABLE}
    QUALIFY k_timestamp = max(k_timestamp) OVER (PARTITION BY id, k_partition, date_start))"""

STAGING = f"""
    SELECT *, lead(date_start) OVER (ORDER BY date_start, kafka_offset, k_partition, kafka_topic) AS date_end
    FROM {LAST_OF_DAY}"""

DAILY_HISTORY = f"""
    SELECT *, lead(date_start) OVER (PARTITION BY id ORDER BY date_start) AS date_end
    FROM (SELECT * FROM {MESSAGES} QUALIFY row_number() OVER (PARTITION BY id, date_start {NEWEST_FIRST}) = 1)"""

CURRENT_SNAPSHOT = f"""
    SELECT * EXCLUDE (date_start), min(k_timestamp) OVER (PARTITION BY id) AS first_seen,
           count(*) OVER (PARTITION BY id) AS messages
    FROM {MESSAGES} QUALIFY row_number() OVER (PARTITION BY id {NEWEST_FIRST}) = 1"""

TRACKED = """
    agent_name area city country dis_id email external_id human_code landline_num license_num mobile_num post_code
    s_name source_id source_system status street street_number tax_id""".split()
DIFFERING = ", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER agent THEN '{c}' END"
    for c in TRACKED
)

CHANGE_HISTORY = f"""
    WITH compared AS (
        SELECT *, CASE WHEN row_number() OVER agent > 1 THEN concat_ws(',', {DIFFERING}) END AS changed_fields
        FROM (SELECT * FROM {MESSAGES} QUALIFY row_number() OVER (PARTITION BY id, k_timestamp {NEWEST_FIRST}) = 1)
        WINDOW agent AS (PARTITION BY id ORDER BY k_timestamp)),
    numbered AS (
        SELECT *, count(*) FILTER (changed_fields IS DISTINCT FROM '') OVER (PARTITION BY id ORDER BY k_timestamp)
                  AS version_no
        FROM compared),
    sized AS (SELECT *, count(*) OVER (PARTITION BY id, version_no) AS messages FROM numbered)
    SELECT id, version_no::INT AS version_no, k_timestamp AS valid_from,
           lead(k_timestamp) OVER (PARTITION BY id ORDER BY k_timestamp) AS valid_to,
           status, area, dis_id, messages, changed_fields
    FROM sized WHERE changed_fields IS DISTINCT FROM ''"""

DAILY_HEADCOUNT = f"""
    SELECT as_of_date, country, status, count(*) AS agents, count(*) FILTER (first_day = as_of_date) AS new_agents
    FROM (
        SELECT *, unnest(generate_series(
            greatest(date_start, DATE '2024-07-01'), least(date_end - 1, DATE '2025-03-03'), INTERVAL 1 DAY))::DATE
            AS as_of_date
        FROM (SELECT *, min(date_start) OVER (PARTITION BY id) AS first_day FROM ({DAILY_HISTORY})))
    GROUP BY ALL"""

REPEATED_DAYS = f"""
    SELECT id, date_start, count(*) AS kept_rows, count(DISTINCT (kafka_topic, k_partition, kafka_offset)) AS messages,
           count(DISTINCT k_partition) AS partition_count, kept_rows > messages AS has_redelivery,
           messages > partition_count AS has_time_tie, partition_count > 1 AS spans_partitions
    FROM {LAST_OF_DAY} GROUP BY id, date_start HAVING count(*) > 1"""

OFFSET_AUDIT = f"""
    WITH walked AS (
        SELECT *, kafka_offset - lag(kafka_offset) OVER log - 1 AS skipped, time < max(time) OVER log AS is_early
        FROM (SELECT kafka_topic, k_partition, kafka_offset, {MESSAGE_TIME} AS time, count(*) AS deliveries
              FROM raw_sales_agent GROUP BY ALL)
        WINDOW log AS (PARTITION BY kafka_topic, k_partition ORDER BY kafka_offset))
    SELECT kafka_topic, k_partition, count(*) AS messages, sum(deliveries - 1)::BIGINT AS redeliveries,
           min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
           coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (skipped > 0) AS gaps,
           count(*) FILTER (time IS NULL) AS unreadable_times, count(*) FILTER (is_early) AS out_of_order
    FROM walked GROUP BY ALL"""

IDENTITY_CLUSTERS = """
    WITH RECURSIVE held AS (
        SELECT DISTINCT id, unnest([1, 2, 3]) AS field,
               unnest([trim(tax_id, ' '), lower(trim(email, ' ')), trim(mobile_num, ' ')]) AS value
        FROM raw_sales_agent WHERE id IS NOT NULL),
    links AS (SELECT DISTINCT a.id, b.id AS other FROM held a JOIN held b USING (field, value) WHERE value <> ''),
    reached(id, other) AS (
        SELECT DISTINCT id, id FROM held
        UNION SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other)
    SELECT id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY id"""

DISTRIBUTOR_CHAINS = f"""
    WITH RECURSIVE agents AS (SELECT id, dis_id FROM ({CURRENT_SNAPSHOT})),
    placed(id, root_id, depth) AS (
        SELECT id, id, 0 FROM agents WHERE dis_id IS NULL OR dis_id NOT IN (SELECT id FROM agents)
        UNION ALL SELECT a.id, p.root_id, p.depth + 1 FROM placed p JOIN agents a ON a.dis_id = p.id)
    SELECT id, root_id, depth, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS network_size,
           root_id IS NULL AS reaches_ring
    FROM agents LEFT JOIN placed USING (id)"""
