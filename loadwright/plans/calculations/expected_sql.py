"""Reference implementations of the calculation queries in DuckDB SQL, used as expected results in tests."""

from itertools import pairwise

FIXED = "calculation_oid, created_date, last_modified_date"

DOCUMENTS = """(
    SELECT json_string, doc ->> '$._id."$oid"' AS calculation_oid,
           epoch_ms(try_cast(doc ->> '$.created_date."$date"' AS BIGINT)) AS created_date,
           epoch_ms(try_cast(doc ->> '$.last_modified_date."$date"' AS BIGINT)) AS last_modified_date,
           [e FOR e IN json_extract(doc, '$.inputs[*]')
              IF json_type(e, '$.name') = 'VARCHAR' AND (e ->> '$.name') <> ''] AS inputs,
           CASE WHEN json_string IS NULL THEN 'null_document'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
                WHEN json_type(doc, '$._id."$oid"') IS DISTINCT FROM 'VARCHAR' THEN 'no_oid'
                WHEN coalesce(json_type(doc, '$.created_date."$date"'), '') NOT LIKE '%BIGINT' THEN 'no_created'
                WHEN coalesce(json_type(doc, '$.last_modified_date."$date"'), '') NOT LIKE '%BIGINT' THEN 'no_modified'
                WHEN len(inputs) = 0 THEN 'no_entries'
                ELSE 'ok' END AS outcome
    FROM (SELECT json_string, CASE WHEN json_valid(json_string) THEN json_string END::JSON AS doc FROM calculations))"""

ENTRIES = f"""(
    SELECT {FIXED}, entry ->> '$.name' AS raw_name,
           lower(translate(replace(raw_name, '-', '__'), '. ', '__')) AS input_name,
           json_type(entry, '$.value') AS value_type, entry ->> '$.value' AS text, coalesce(text, 'unknown') AS value
    FROM (SELECT *, unnest(inputs) AS entry FROM {DOCUMENTS} WHERE outcome = 'ok'))"""

RESUME_DAY = "(SELECT coalesce(max(last_modified_date)::DATE, DATE '2024-11-01') FROM calculation_inputs)"


def batch_between_sql(start: str, end: str) -> str:
    return f"(SELECT * FROM {ENTRIES} WHERE last_modified_date >= {start} AND last_modified_date < {end})"


def latest_cells_sql(batch_sql: str) -> str:
    """Return SQL selecting the cells of each calculation's latest save, one for every column in the batch of entries."""
    return f"""(
    WITH batch AS {batch_sql},
    newest AS (
        SELECT * FROM batch
        QUALIFY rank() OVER (PARTITION BY calculation_oid ORDER BY last_modified_date DESC, created_date DESC) = 1),
    filled AS (
        SELECT calculation_oid, input_name, string_agg(DISTINCT value, '' ORDER BY value) AS text
        FROM (SELECT calculation_oid, input_name, raw_name, min(value) AS value FROM newest GROUP BY ALL) GROUP BY ALL),
    grid AS (
        SELECT *, unnest((SELECT list(DISTINCT input_name) FROM batch)) AS input_name
        FROM (SELECT DISTINCT {FIXED} FROM newest))
    SELECT {FIXED}, input_name, coalesce(nullif(text, ''), 'not applicable') AS input_value
    FROM grid LEFT JOIN filled USING (calculation_oid, input_name))"""


STORED_CELLS = f"""(
    UNPIVOT (SELECT *, row_number() OVER () AS row_no FROM calculation_inputs)
    ON COLUMNS(* EXCLUDE ({FIXED}, row_no)) INTO NAME input_name VALUE input_value)"""


def _cell_comparison_sql(start: str, end: str, stored_sql: str = STORED_CELLS) -> str:
    """Return SQL selecting every cell of the merged table with its old (target) and new (batch) values."""
    return f"""(
    WITH old AS MATERIALIZED {stored_sql}, new AS MATERIALIZED {latest_cells_sql(batch_between_sql(start, end))},
    grid AS (
        SELECT *, unnest((SELECT list(input_name) FROM (SELECT input_name FROM old UNION SELECT input_name FROM new)))
                  AS input_name
        FROM (SELECT DISTINCT {FIXED}, row_no FROM old)
        FULL JOIN (SELECT DISTINCT {FIXED} FROM new) n(calculation_oid, new_created, new_modified)
        USING (calculation_oid))
    SELECT g.*, coalesce(g.last_modified_date >= {end}, false) AS is_held,
           coalesce(old.input_value, 'not applicable') AS old_value, new.input_value AS new_value
    FROM grid g
    LEFT JOIN old ON old.row_no = g.row_no AND old.input_name = g.input_name
    LEFT JOIN new ON new.calculation_oid = g.calculation_oid AND new.input_name = g.input_name)"""


MERGED_CELL = """
    calculation_oid, coalesce(CASE WHEN NOT is_held THEN new_created END, created_date) AS created_date,
    coalesce(CASE WHEN NOT is_held THEN new_modified END, last_modified_date) AS last_modified_date,
    input_name, coalesce(CASE WHEN NOT is_held THEN new_value END, old_value) AS input_value"""


def _merged(start: str, end: str) -> str:
    return f"SELECT {MERGED_CELL} FROM {_cell_comparison_sql(start, end)}"


def _feed_run_sql(run_no: int, start: str, end: str) -> str:
    """Return the CTEs for one merge run: the resulting table cells and the change feed rows."""
    return f"""
    compared{run_no} AS MATERIALIZED {_cell_comparison_sql(f"DATE '{start}'", f"DATE '{end}'", f"(FROM cells{run_no - 1})")},
    cells{run_no} AS MATERIALIZED (
        SELECT {MERGED_CELL}, dense_rank() OVER (ORDER BY calculation_oid, c.row_no) AS row_no FROM compared{run_no} c),
    feed{run_no} AS (
        SELECT {run_no} AS run_no, calculation_oid, if(row_no IS NULL, 'insert', 'update') AS merge_action,
               new_created AS created_date, new_modified AS last_modified_date,
               coalesce(string_agg(input_name, ',' ORDER BY input_name) FILTER (old_value <> new_value), '')
                   AS changed_columns
        FROM compared{run_no} c WHERE new_modified IS NOT NULL AND NOT is_held
        GROUP BY calculation_oid, row_no, new_created, new_modified
        HAVING row_no IS NULL OR changed_columns <> ''
            OR bool_or(c.created_date <> new_created OR c.last_modified_date <> new_modified))"""


CHANGE_FEED = f"""
    WITH cells0 AS MATERIALIZED {STORED_CELLS}, {_feed_run_sql(1, "2024-11-01", "2025-02-01")},
    {_feed_run_sql(2, "2025-01-20", "2025-03-04")}, {_feed_run_sql(3, "2025-01-20", "2025-03-04")}
    FROM feed1 UNION ALL FROM feed2 UNION ALL FROM feed3"""

MERGE_RECENT = _merged(RESUME_DAY, "DATE '2025-03-04'")

MERGE_RANGE = _merged("DATE '2024-12-01'", "DATE '2025-01-11'")

MONTH_STARTS = [
    f"DATE '{month}-01'"
    for month in ("2024-11", "2024-12", "2025-01", "2025-02", "2025-03", "2025-04")
]
MONTHLY_CELLS = " UNION ALL ".join(
    f"SELECT * FROM {latest_cells_sql(batch_between_sql(*bounds))}"
    for bounds in pairwise(MONTH_STARTS)
)

BACKFILL_IN_TWO_RUNS = f"""
    SELECT * FROM (
        SELECT calculation_oid, arg_max(c.created_date, c.last_modified_date) OVER calculation AS created_date,
               max(c.last_modified_date) OVER calculation AS last_modified_date, input_name, input_value
        FROM ({MONTHLY_CELLS}) c WINDOW calculation AS (PARTITION BY calculation_oid)
        QUALIFY row_number() OVER (PARTITION BY calculation_oid, input_name ORDER BY c.last_modified_date DESC) = 1)
    WHERE input_value <> 'not applicable'"""

MERGE_PREVIEW = f"""
    SELECT calculation_oid,
           CASE WHEN row_no IS NULL THEN 'insert' WHEN is_held THEN 'held'
                WHEN changed > 0 OR retimed THEN 'update' ELSE 'unchanged' END AS merge_action,
           CASE WHEN row_no IS NOT NULL THEN changed::INT END AS changed_cells
    FROM (
        SELECT calculation_oid, row_no, is_held, count(*) FILTER (old_value <> new_value) AS changed,
               created_date <> new_created OR last_modified_date <> new_modified AS retimed
        FROM {_cell_comparison_sql("DATE '2024-12-01'", "DATE '2025-01-11'")} WHERE new_modified IS NOT NULL GROUP BY ALL)"""

LAST_VALUES = f"""
    SELECT DISTINCT {FIXED}, input_name, value AS input_value FROM {ENTRIES}
    QUALIFY row_number() OVER (
        PARTITION BY calculation_oid, raw_name ORDER BY last_modified_date DESC, value, created_date DESC) = 1"""

SHOWN_CELLS = ", ".join(
    f"coalesce(any_value(text) FILTER (input_name = '{name}'), 'not applicable') AS {name}"
    for name in [
        "product",
        "channel",
        "sum_insured",
        "driver_age",
        "post__code",
        "telematics_score",
    ]
)

LAST_VALUES_PIVOT = f"""
    SELECT {FIXED}, {SHOWN_CELLS}, (count(*) FILTER (text <> 'not applicable'))::INT AS filled_cells,
           count(*) OVER (PARTITION BY calculation_oid) AS oid_rows
    FROM (SELECT {FIXED}, input_name, nullif(string_agg(input_value, '' ORDER BY input_value), '') AS text
          FROM ({LAST_VALUES}) GROUP BY ALL)
    GROUP BY {FIXED}"""

DOCUMENT_VALIDATION = f"""
    SELECT outcome, count(*) AS documents, count(DISTINCT json_string) AS distinct_documents,
           coalesce(sum(len(inputs)) FILTER (outcome = 'ok'), 0)::BIGINT AS entries
    FROM {DOCUMENTS} GROUP BY outcome"""

SCHEMA_DRIFT = f"""
    SELECT input_name,
           CASE WHEN filled IS NULL THEN 'new' WHEN oids IS NULL THEN 'target_only' ELSE 'kept' END AS drift,
           coalesce(oids, 0) AS batch_oids, first_modified, coalesce(filled, 0) AS target_filled
    FROM (SELECT input_name, count(DISTINCT calculation_oid) AS oids, min(last_modified_date) AS first_modified
          FROM {batch_between_sql(RESUME_DAY, "DATE '2025-03-04'")} GROUP BY ALL)
    FULL JOIN (SELECT input_name, count(*) FILTER (input_value <> 'not applicable') AS filled
               FROM {STORED_CELLS} GROUP BY ALL) USING (input_name)"""

NAME_COLLISIONS = f"""
    SELECT input_name, count(DISTINCT raw_name) AS spellings,
           string_agg(DISTINCT raw_name, '|' ORDER BY raw_name) AS raw_names, count(DISTINCT calculation_oid) AS oids,
           count(DISTINCT (calculation_oid, last_modified_date)) FILTER (in_save > 1) AS colliding_saves
    FROM (
        SELECT *,
               count(DISTINCT raw_name) OVER (PARTITION BY input_name, calculation_oid, last_modified_date) AS in_save
        FROM {ENTRIES})
    GROUP BY input_name HAVING spellings > 1"""

INPUT_SETS = f"""
    SELECT column_list, count(*) AS calculations, min(last_modified_date) AS first_modified,
           max(last_modified_date) AS last_modified
    FROM (
        SELECT {FIXED}, string_agg(DISTINCT input_name, ',' ORDER BY input_name) AS column_list
        FROM (SELECT * FROM {ENTRIES} QUALIFY rank() OVER (
                  PARTITION BY calculation_oid ORDER BY last_modified_date DESC, created_date DESC) = 1)
        GROUP BY ALL)
    GROUP BY column_list"""

INPUT_CHANGES = f"""
    SELECT calculation_oid, raw_name, changed_at, lag(changed_at) OVER input AS previous_saved_at,
           lag(new_value) OVER input AS old_value, new_value
    FROM (SELECT calculation_oid, raw_name, last_modified_date AS changed_at, min(value) AS new_value
          FROM {ENTRIES} GROUP BY ALL)
    WINDOW input AS (PARTITION BY calculation_oid, raw_name ORDER BY changed_at)
    QUALIFY old_value <> new_value"""

INPUT_PROFILE = f"""
    SELECT input_name, count(*) AS entries, count(DISTINCT calculation_oid) AS oids,
           count(*) FILTER (text IS NULL) AS null_values, count(*) FILTER (text = '') AS empty_strings,
           count(*) FILTER (value_type = 'VARCHAR' AND text <> '') AS other_strings,
           count(*) FILTER (value_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers,
           count(*) FILTER (value_type = 'BOOLEAN') AS booleans,
           count(*) FILTER (value_type IN ('ARRAY', 'OBJECT')) AS nested,
           (max(length(text)) FILTER (value_type = 'VARCHAR'))::INT AS max_string_length
    FROM {ENTRIES} GROUP BY input_name"""

EXACT_INPUT_CARDINALITY = f"""
    SELECT input_name, date_trunc('month', last_modified_date)::DATE AS month_start, count(*) AS entries,
           count(DISTINCT text) AS distinct_values, count(DISTINCT calculation_oid) AS distinct_oids
    FROM {ENTRIES} GROUP BY ALL"""

TARGET_AUDIT = f"""
    SELECT calculation_oid, source_modified, target_modified,
           coalesce(s.n, 0) AS saves, coalesce(t.n, 0) AS target_rows,
           CASE WHEN t.n IS NULL THEN 'missing' WHEN s.n IS NULL THEN 'purged'
                WHEN target_modified < source_modified THEN 'behind'
                WHEN target_modified = source_modified THEN 'current' ELSE 'ahead' END AS audit_result
    FROM (SELECT calculation_oid, max(last_modified_date) AS source_modified, count(DISTINCT last_modified_date) AS n
          FROM {ENTRIES} GROUP BY ALL) s
    FULL JOIN (SELECT calculation_oid, max(last_modified_date) AS target_modified, count(*) AS n
               FROM calculation_inputs GROUP BY ALL) t USING (calculation_oid)"""

MERGE_SUMMARY = f"""
    WITH batch AS MATERIALIZED {batch_between_sql(RESUME_DAY, "DATE '2025-03-04'")}
    SELECT 'Update from ' || {RESUME_DAY} || ' to 2025-03-04 Completed' AS status,
           (SELECT coalesce(string_agg(DISTINCT input_name, ',' ORDER BY input_name), '') FROM batch
            WHERE input_name NOT IN (SELECT column_name FROM (DESCRIBE calculation_inputs))) AS new_columns,
           (SELECT count(*) FROM {DOCUMENTS} WHERE outcome NOT IN ('ok', 'no_entries')) AS quarantined,
           (SELECT count(*) FROM calculation_inputs
            FULL JOIN (SELECT DISTINCT calculation_oid FROM batch) USING (calculation_oid)) AS rows_after"""

PURGE = f"""
    SELECT {FIXED} FROM calculation_inputs
    QUALIFY max(last_modified_date) OVER (PARTITION BY calculation_oid) >= '2025-03-03' OR calculation_oid IN (
        SELECT calculation_oid FROM {DOCUMENTS} WHERE outcome NOT IN ('null_document', 'not_json_object', 'no_oid'))"""

WRONG_CELLS = f"""
    SELECT calculation_oid, last_modified_date, input_name, t.input_value AS stored_value, s.input_value AS source_value
    FROM {STORED_CELLS} t
    JOIN {latest_cells_sql(f"(SELECT * FROM {ENTRIES} SEMI JOIN calculation_inputs USING ({FIXED}))")} s
        USING ({FIXED}, input_name)
    WHERE s.input_value NOT IN (t.input_value, 'not applicable')"""
