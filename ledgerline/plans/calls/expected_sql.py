"""Plain DuckDB SQL statements of what the calls queries return.

They run over support_calls, employees and call_files registered as views.
DuckDB's JSON reader is strict (no single quotes or trailing text), which is
the definition of one JSON value used by the validator.
"""

FETCH = """
SELECT c.call_id, f.file_name, f.body
FROM support_calls c
LEFT JOIN call_files f ON f.file_name = 'call_' || c.call_id::VARCHAR || '.json'"""

_VALIDATED = f"""
WITH fetched AS ({FETCH.replace('SELECT c.call_id,', 'SELECT c.call_id, c.call_time,')}),
parsed AS (
  SELECT *, body IS NOT NULL AND json_valid(body) AS ok_json FROM fetched),
typed AS (
  SELECT *,
    CASE WHEN ok_json THEN json_exists(body, '$.call_id') AND json_exists(body, '$.duration_sec')
                           AND json_exists(body, '$.short_description') END AS has_keys,
    CASE WHEN ok_json THEN json_type(body, '$.call_id') IN ('BIGINT', 'UBIGINT')
                           AND TRY_CAST(json_extract(body, '$.call_id') AS BIGINT) IS NOT NULL
                           AND json_type(body, '$.duration_sec') IN ('BIGINT', 'UBIGINT')
                           AND TRY_CAST(json_extract(body, '$.duration_sec') AS INTEGER) IS NOT NULL
    END AS ok_types
  FROM parsed),
reasons AS (
  SELECT *, CASE WHEN body IS NULL THEN 'missing_file'
                 WHEN NOT ok_json THEN 'invalid_json'
                 WHEN NOT has_keys THEN 'missing_fields'
                 WHEN NOT ok_types THEN 'invalid_type'
                 WHEN TRY_CAST(json_extract(body, '$.duration_sec') AS INTEGER) < 0 THEN 'negative_duration'
            END AS reject_reason
  FROM typed)
SELECT call_id, call_time,
       CASE WHEN reject_reason IS NULL THEN json_extract(body, '$.call_id')::BIGINT END AS file_call_id,
       CASE WHEN reject_reason IS NULL THEN json_extract(body, '$.duration_sec')::INTEGER END AS duration_sec,
       CASE WHEN reject_reason IS NULL THEN json_extract_string(body, '$.short_description') END
           AS short_description,
       reject_reason
FROM reasons"""

VALIDATE = f"""
SELECT call_id, file_call_id, duration_sec, short_description, reject_reason FROM ({_VALIDATED})"""

ENRICHED = f"""
WITH v AS ({_VALIDATED}),
best AS (SELECT file_call_id AS call_id,
                arg_max({{'d': duration_sec, 's': short_description}}, {{'t': call_time, 'c': call_id}}) AS w
         FROM v WHERE reject_reason IS NULL GROUP BY file_call_id)
SELECT c.call_id, c.employee_id, e.full_name, e.team, e.role, c.call_time, c.phone, c.direction, c.status,
       best.w.d AS duration_sec, best.w.s AS short_description
FROM support_calls c
JOIN employees e USING (employee_id)
LEFT JOIN best USING (call_id)"""

ORPHANED = """
SELECT * FROM support_calls WHERE employee_id NOT IN (SELECT employee_id FROM employees)"""

DETECT_NEW = """
SELECT * FROM support_calls WHERE call_time > TIMESTAMP '1970-01-01 00:00:00'"""

AGENT_DAILY_CALL_STATS = f"""
SELECT employee_id, call_time::DATE AS call_date, team, count(*) AS calls,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'missed') AS missed,
       count(*) FILTER (WHERE status = 'voicemail') AS voicemail,
       sum(duration_sec)::BIGINT AS total_duration_sec, avg(duration_sec)::DOUBLE AS avg_duration_sec
FROM ({ENRICHED}) GROUP BY 1, 2, 3"""

TEAM_HOURLY_CALL_VOLUME = f"""
SELECT team, call_hour, calls, inbound,
       sum(calls) OVER (PARTITION BY team ORDER BY call_hour)::BIGINT AS running_calls
FROM (SELECT team, date_trunc('hour', call_time) AS call_hour, count(*) AS calls,
             count(*) FILTER (WHERE direction = 'inbound') AS inbound
      FROM ({ENRICHED}) GROUP BY 1, 2)"""

BATCH_METRICS = f"""
SELECT (SELECT count(*) FROM support_calls) AS calls_detected,
       (SELECT count(*) FROM ({VALIDATE}) WHERE reject_reason IS NULL) AS files_accepted,
       (SELECT count(*) FROM ({VALIDATE}) WHERE reject_reason IS NOT NULL) AS files_rejected,
       (SELECT count(*) FROM ({ENRICHED})) AS rows_enriched,
       (SELECT count(*) FROM ({ENRICHED})) AS rows_loaded"""

REPEAT_CALLER_SESSIONS = """
WITH ordered AS (
  SELECT phone, call_time, status,
         CASE WHEN lag(call_time) OVER (PARTITION BY phone ORDER BY call_time) IS NULL
                OR call_time - lag(call_time) OVER (PARTITION BY phone ORDER BY call_time) > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS new_session
  FROM support_calls),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY phone ORDER BY call_time
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM ordered)
SELECT phone, min(call_time) AS session_start, max(call_time) AS session_end, count(*) AS calls,
       count(*) FILTER (WHERE status = 'missed') AS missed
FROM numbered GROUP BY phone, sid"""

MISSED_CALL_RECOVERY = """
WITH numbers AS (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM support_calls),
c AS (SELECT *, nullif(CASE WHEN length(digits) = 11 AND digits LIKE '1%' THEN digits[2:] ELSE digits END, '') AS number
      FROM numbers)
SELECT m.call_id, any_value(m.call_time) AS call_time, min({'t': a.call_time, 'i': a.call_id}).i AS recovered_by,
       arg_min(a.direction, {'t': a.call_time, 'i': a.call_id}) AS recovered_direction,
       date_diff('microsecond', any_value(m.call_time), min(a.call_time)) / 60e6 AS wait_min
FROM c m LEFT JOIN c a ON a.number = m.number AND a.status = 'completed' AND a.call_time > m.call_time
WHERE m.direction = 'inbound' AND m.status IN ('missed', 'voicemail')
GROUP BY m.call_id"""

TELEPHONY_FILES_UNUSED = f"""
WITH v AS (SELECT 'call_' || call_id || '.json' AS file_name, * FROM ({_VALIDATED}) WHERE reject_reason IS DISTINCT FROM 'missing_file'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY file_call_id ORDER BY call_time DESC, call_id DESC) AS place FROM v)
SELECT f.file_name, r.file_call_id AS claimed_call_id, r.duration_sec,
       CASE WHEN r.file_name IS NULL THEN 'unrequested' WHEN reject_reason IS NOT NULL THEN reject_reason
            WHEN c.call_id IS NULL THEN 'unknown_call'
            WHEN c.employee_id NOT IN (SELECT employee_id FROM employees) THEN 'orphan' ELSE 'outranked' END AS reason
FROM call_files f LEFT JOIN ranked r USING (file_name) LEFT JOIN support_calls c ON c.call_id = r.file_call_id
WHERE r.file_name IS NULL OR reject_reason IS NOT NULL OR c.call_id IS NULL OR place > 1
      OR c.employee_id NOT IN (SELECT employee_id FROM employees)"""
