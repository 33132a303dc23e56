"""Reference SQL for the report queries, in DuckDB's dialect.

Each constant states what one query returns, independently of the Spark code,
over the stored tables registered as views under their own names. The tests
run both and compare. DuckDB's ``dayofweek`` starts at 0 and its integer sums
are HUGEINT, hence the ``+ 1`` and the casts.
"""

CLEAN_CTE = r"""
WITH clean AS (
  SELECT record_id, caller_number, callee_number,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS timestamp,
         call_type, duration, status, caller_operator, callee_operator,
         coalesce(data_usage_kb, 0) AS data_usage_kb, cost, received_at
  FROM call_records
  WHERE duration >= 0
), clean_calls AS (
  SELECT *, CAST(timestamp AS DATE) AS call_date,
         CAST(hour(timestamp) AS INTEGER) AS call_hour,
         CASE WHEN status = 'ANSWERED' THEN 1 ELSE 0 END AS call_success,
         CASE WHEN status = 'ANSWERED' THEN duration ELSE 0 END AS effective_duration
  FROM clean
)
"""

_MONEY = "CAST(sum(CAST(round({c} * 100) AS BIGINT)) AS DOUBLE) / 100"
_TOTAL_COST = _MONEY.format(c="cost")

_USER_ACTIVITY_BODY = f"""
SELECT caller_number, count(*) AS total_calls,
       CAST(sum(effective_duration) AS BIGINT) AS total_duration_seconds,
       avg(effective_duration) AS avg_duration_seconds,
       CAST(sum(call_success) AS BIGINT) AS successful_calls,
       {_TOTAL_COST} AS total_cost,
       count(*) FILTER (WHERE call_type = 'VOICE') AS voice_calls,
       count(*) FILTER (WHERE call_type = 'SMS') AS sms_count,
       count(*) FILTER (WHERE call_type = 'DATA') AS data_sessions,
       CAST(sum(data_usage_kb) AS BIGINT) AS total_data_usage_kb,
       CAST(sum(call_success) AS DOUBLE) / count(*) AS call_success_rate
FROM clean_calls GROUP BY caller_number
"""

CLEAN_CALLS_SQL = CLEAN_CTE + "SELECT * FROM clean_calls"

QUALITY_REPORT_RAW_SQL = """
SELECT count(*) AS total_records,
       count(*) FILTER (WHERE record_id IS NULL) AS null_record_id,
       count(*) FILTER (WHERE caller_number IS NULL) AS null_caller_number,
       count(*) FILTER (WHERE callee_number IS NULL) AS null_callee_number,
       count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamp,
       count(*) FILTER (WHERE call_type IS NULL) AS null_call_type,
       count(*) FILTER (WHERE duration IS NULL) AS null_duration,
       count(*) FILTER (WHERE status IS NULL) AS null_status,
       count(*) FILTER (WHERE caller_operator IS NULL) AS null_caller_operator,
       count(*) FILTER (WHERE callee_operator IS NULL) AS null_callee_operator,
       count(*) FILTER (WHERE data_usage_kb IS NULL) AS null_data_usage_kb,
       count(*) FILTER (WHERE cost IS NULL) AS null_cost,
       count(*) FILTER (WHERE received_at IS NULL) AS null_received_at,
       count(*) FILTER (WHERE call_type NOT IN ('VOICE', 'SMS', 'DATA')) AS invalid_call_types,
       count(*) FILTER (WHERE duration < 0) AS negative_durations
FROM call_records
"""

QUALITY_REPORT_CLEAN_SQL = CLEAN_CTE + """
SELECT count(*) AS total_records,
       count(*) FILTER (WHERE record_id IS NULL) AS null_record_id,
       count(*) FILTER (WHERE caller_number IS NULL) AS null_caller_number,
       count(*) FILTER (WHERE callee_number IS NULL) AS null_callee_number,
       count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamp,
       count(*) FILTER (WHERE call_type IS NULL) AS null_call_type,
       count(*) FILTER (WHERE duration IS NULL) AS null_duration,
       count(*) FILTER (WHERE status IS NULL) AS null_status,
       count(*) FILTER (WHERE caller_operator IS NULL) AS null_caller_operator,
       count(*) FILTER (WHERE callee_operator IS NULL) AS null_callee_operator,
       count(*) FILTER (WHERE data_usage_kb IS NULL) AS null_data_usage_kb,
       count(*) FILTER (WHERE cost IS NULL) AS null_cost,
       count(*) FILTER (WHERE received_at IS NULL) AS null_received_at,
       count(*) FILTER (WHERE call_date IS NULL) AS null_call_date,
       count(*) FILTER (WHERE call_hour IS NULL) AS null_call_hour,
       count(*) FILTER (WHERE call_success IS NULL) AS null_call_success,
       count(*) FILTER (WHERE effective_duration IS NULL) AS null_effective_duration,
       count(*) FILTER (WHERE call_type NOT IN ('VOICE', 'SMS', 'DATA')) AS invalid_call_types
FROM clean_calls
"""

USER_ACTIVITY_SQL = CLEAN_CTE + _USER_ACTIVITY_BODY

HOURLY_PATTERNS_SQL = CLEAN_CTE + """
SELECT call_hour, count(*) AS total_calls,
       CAST(sum(effective_duration) AS BIGINT) AS total_duration_seconds,
       avg(effective_duration) AS avg_duration_seconds,
       count(*) FILTER (WHERE call_type = 'VOICE') AS voice_calls,
       count(*) FILTER (WHERE call_type = 'SMS') AS sms_count,
       count(*) FILTER (WHERE call_type = 'DATA') AS data_sessions
FROM clean_calls GROUP BY call_hour
"""

OPERATOR_PERFORMANCE_SQL = CLEAN_CTE + """
SELECT caller_operator, count(*) AS total_calls,
       CAST(sum(effective_duration) AS BIGINT) AS total_duration_seconds,
       CAST(sum(call_success) AS BIGINT) AS successful_calls,
       CAST(count(*) - sum(call_success) AS BIGINT) AS failed_calls,
       CAST(sum(call_success) AS DOUBLE) / count(*) AS success_rate
FROM clean_calls GROUP BY caller_operator
"""

DAILY_PATTERNS_SQL = CLEAN_CTE + f"""
SELECT CAST(dayofweek(timestamp) + 1 AS INTEGER) AS day_of_week, count(*) AS total_calls,
       CAST(sum(effective_duration) AS BIGINT) AS total_duration_seconds,
       avg(effective_duration) AS avg_duration_seconds,
       count(*) FILTER (WHERE call_type = 'VOICE') AS voice_calls,
       count(*) FILTER (WHERE call_type = 'SMS') AS sms_count,
       count(*) FILTER (WHERE call_type = 'DATA') AS data_sessions,
       CAST(sum(data_usage_kb) AS BIGINT) AS total_data_usage_kb,
       {_TOTAL_COST} AS total_cost
FROM clean_calls GROUP BY 1
"""

HOURLY_BY_TYPE_SQL = CLEAN_CTE + f"""
SELECT call_hour, call_type, count(*) AS total_calls,
       CAST(sum(effective_duration) AS BIGINT) AS total_duration_seconds,
       avg(effective_duration) AS avg_duration_seconds,
       CAST(sum(data_usage_kb) AS BIGINT) AS total_data_usage_kb,
       {_TOTAL_COST} AS total_cost
FROM clean_calls GROUP BY call_hour, call_type
"""

DURATION_BUCKETS_SQL = CLEAN_CTE + """
SELECT CASE WHEN duration < 60 THEN '< 1 min' WHEN duration < 300 THEN '1-5 mins'
            WHEN duration < 600 THEN '5-10 mins' WHEN duration < 1800 THEN '10-30 mins'
            ELSE '> 30 mins' END AS duration_bucket,
       count(*) AS num_calls
FROM clean_calls WHERE call_type = 'VOICE' GROUP BY 1
"""

CALL_TYPE_DISTRIBUTION_SQL = CLEAN_CTE + """
SELECT call_type, count(*) AS count FROM clean_calls GROUP BY call_type
"""

RAW_CALL_TYPE_DISTRIBUTION_SQL = """
SELECT call_type, count(*) AS count FROM call_records GROUP BY call_type
"""

STATUS_DISTRIBUTION_SQL = CLEAN_CTE + """
SELECT status, count, ((count * 2000 + total) // (2 * total)) / 10.0 AS share_pct
FROM (SELECT status, count(*) AS count, sum(count(*)) OVER () AS total
      FROM clean_calls GROUP BY status)
"""

DATASET_OVERVIEW_SQL = CLEAN_CTE + """
SELECT count(*) AS total_records, count(DISTINCT caller_number) AS unique_callers,
       count(DISTINCT callee_number) AS unique_callees
FROM clean_calls
"""

DURATION_STATS_BY_TYPE_SQL = CLEAN_CTE + """
SELECT call_type, count(*) AS total_calls, avg(duration) AS avg_duration,
       min(duration) AS min_duration, max(duration) AS max_duration
FROM clean_calls GROUP BY call_type
"""

HIGH_USAGE_USERS_SQL = CLEAN_CTE + "SELECT * FROM (" + _USER_ACTIVITY_BODY + """)
WHERE total_duration_seconds > 7200
ORDER BY total_duration_seconds DESC, caller_number ASC NULLS FIRST
"""

PEAK_HOURS_SQL = CLEAN_CTE + """
SELECT call_hour, count(*) AS call_volume FROM clean_calls GROUP BY call_hour
ORDER BY call_volume DESC, call_hour ASC NULLS FIRST
"""

TOP_USERS_BY_CALLS_SQL = CLEAN_CTE + "SELECT * FROM (" + _USER_ACTIVITY_BODY + """)
ORDER BY total_calls DESC, caller_number ASC NULLS FIRST LIMIT 10
"""

TOP_USERS_BY_DURATION_SQL = CLEAN_CTE + """
SELECT caller_number, total_duration_seconds, total_duration_seconds / 60.0 AS total_duration_minutes
FROM (SELECT caller_number, CAST(sum(effective_duration) AS BIGINT) AS total_duration_seconds
      FROM clean_calls GROUP BY caller_number)
ORDER BY total_duration_seconds DESC, caller_number ASC NULLS FIRST LIMIT 10
"""

TOP_CALLERS_BY_COST_SQL = CLEAN_CTE + f"""
SELECT caller_number, total_cost, total_calls, total_cost / total_calls AS avg_cost_per_call
FROM (SELECT caller_number, {_TOTAL_COST} AS total_cost, count(*) AS total_calls
      FROM clean_calls GROUP BY caller_number)
ORDER BY total_cost DESC NULLS LAST, caller_number ASC NULLS FIRST LIMIT 5
"""

HOURLY_TYPE_STACK_SQL = CLEAN_CTE + """
SELECT call_hour, total_calls, voice_calls, sms_count, data_sessions,
       voice_calls AS sms_base, voice_calls + sms_count AS data_base
FROM (SELECT call_hour, count(*) AS total_calls,
             count(*) FILTER (WHERE call_type = 'VOICE') AS voice_calls,
             count(*) FILTER (WHERE call_type = 'SMS') AS sms_count,
             count(*) FILTER (WHERE call_type = 'DATA') AS data_sessions
      FROM clean_calls GROUP BY call_hour)
ORDER BY call_hour ASC NULLS FIRST
"""

WEEKDAY_SERIES_SQL = CLEAN_CTE + """
SELECT day_of_week,
       CASE day_of_week WHEN 1 THEN 'Sun' WHEN 2 THEN 'Mon' WHEN 3 THEN 'Tue' WHEN 4 THEN 'Wed'
                        WHEN 5 THEN 'Thu' WHEN 6 THEN 'Fri' WHEN 7 THEN 'Sat' END AS day_name,
       total_calls, avg_duration_seconds / 60.0 AS avg_duration_minutes
FROM (SELECT CAST(dayofweek(timestamp) + 1 AS INTEGER) AS day_of_week, count(*) AS total_calls,
             avg(effective_duration) AS avg_duration_seconds
      FROM clean_calls GROUP BY 1)
ORDER BY day_of_week ASC NULLS FIRST
"""

OPERATOR_SCORECARD_SQL = CLEAN_CTE + """
SELECT caller_operator, count(*) AS total_calls,
       100.0 * (CAST(sum(call_success) AS DOUBLE) / count(*)) AS success_rate_pct
FROM clean_calls GROUP BY caller_operator
"""

CALL_EDGES_SQL = CLEAN_CTE + """
SELECT caller_number, callee_number, duration FROM clean_calls
"""

DAILY_TRAFFIC_BY_DATE_SQL = CLEAN_CTE + f"""
SELECT call_date, count(*) AS total_calls,
       CAST(sum(effective_duration) AS BIGINT) AS total_duration_seconds,
       CAST(sum(call_success) AS BIGINT) AS successful_calls,
       {_TOTAL_COST} AS total_cost,
       count(DISTINCT caller_number) AS unique_callers
FROM clean_calls GROUP BY call_date
"""

CALLEE_ACTIVITY_SQL = CLEAN_CTE + """
SELECT callee_number, count(*) AS calls_received,
       CAST(sum(call_success) AS BIGINT) AS answered_calls,
       CAST(sum(effective_duration) AS BIGINT) AS total_duration_seconds,
       count(DISTINCT caller_number) AS distinct_callers
FROM clean_calls GROUP BY callee_number
"""

INTERCONNECT_MATRIX_SQL = CLEAN_CTE + f"""
SELECT caller_operator, callee_operator, count(*) AS total_calls,
       CAST(sum(effective_duration) AS BIGINT) AS total_duration_seconds,
       {_TOTAL_COST} AS total_cost
FROM clean_calls GROUP BY caller_operator, callee_operator
"""

CARRIER_HOURLY_SUCCESS_SQL = CLEAN_CTE + """
SELECT caller_operator, call_hour, count(*) AS total_calls,
       CAST(sum(call_success) AS BIGINT) AS successful_calls,
       CAST(sum(call_success) AS DOUBLE) / count(*) AS success_rate
FROM clean_calls GROUP BY caller_operator, call_hour
"""

WEEKDAY_HOUR_HEATMAP_SQL = CLEAN_CTE + """
SELECT CAST(dayofweek(timestamp) + 1 AS INTEGER) AS day_of_week, call_hour,
       count(*) AS total_calls, avg(effective_duration) AS avg_duration_seconds
FROM clean_calls WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

DATA_USAGE_BY_CARRIER_SQL = CLEAN_CTE + """
SELECT caller_operator, count(*) AS data_sessions,
       CAST(sum(data_usage_kb) AS BIGINT) AS total_data_usage_kb,
       CAST(sum(data_usage_kb) AS DOUBLE) / count(*) AS avg_kb_per_session,
       max(data_usage_kb) AS max_kb
FROM clean_calls WHERE call_type = 'DATA' GROUP BY caller_operator
"""

CALLER_FIRST_LAST_SEEN_SQL = CLEAN_CTE + """
SELECT caller_number, min(timestamp) AS first_call_at, max(timestamp) AS last_call_at,
       count(DISTINCT call_date) AS active_days, count(*) AS total_calls
FROM clean_calls WHERE caller_number IS NOT NULL AND timestamp IS NOT NULL
GROUP BY caller_number
"""

REVENUE_BY_DATE_AND_CARRIER_SQL = CLEAN_CTE + f"""
SELECT call_date, caller_operator, count(*) AS records, count(cost) AS priced_records,
       {_TOTAL_COST} AS revenue
FROM clean_calls GROUP BY call_date, caller_operator
"""

LATE_ARRIVING_RECORDS_SQL = CLEAN_CTE + """
SELECT call_date, count(*) AS records,
       count(*) FILTER (WHERE delay_us > 3600000000) AS late_1h,
       count(*) FILTER (WHERE delay_us > 86400000000) AS late_24h,
       CAST(trunc(max(delay_us) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM (SELECT call_date, epoch_us(received_at) - epoch_us(timestamp) AS delay_us
      FROM clean_calls WHERE timestamp IS NOT NULL)
GROUP BY call_date
"""

TOP_CALLERS_PER_CARRIER_SQL = CLEAN_CTE + """
SELECT caller_operator, rank, caller_number, total_calls FROM (
  SELECT caller_operator, caller_number, total_calls,
         CAST(row_number() OVER (PARTITION BY caller_operator
                                 ORDER BY total_calls DESC, caller_number ASC) AS INTEGER) AS rank
  FROM (SELECT caller_operator, caller_number, count(*) AS total_calls
        FROM clean_calls WHERE caller_number IS NOT NULL
        GROUP BY caller_operator, caller_number))
WHERE rank <= 3
"""

TOP_CONTACTS_PER_CALLER_SQL = CLEAN_CTE + """
SELECT caller_number, callee_number, calls, total_calls FROM (
  SELECT caller_number, callee_number, calls,
         CAST(sum(calls) OVER (PARTITION BY caller_number) AS BIGINT) AS total_calls,
         row_number() OVER (PARTITION BY caller_number ORDER BY calls DESC, callee_number ASC) AS rn
  FROM (SELECT caller_number, callee_number, count(*) AS calls FROM clean_calls
        WHERE caller_number IS NOT NULL AND callee_number IS NOT NULL
        GROUP BY caller_number, callee_number))
WHERE rn = 1
"""

DEDUP_CALL_RECORDS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at) AS rn
  FROM call_records)
WHERE rn = 1
"""

DUPLICATE_DELIVERY_STATS_SQL = """
SELECT record_id, count(*) AS deliveries, count(DISTINCT received_at) AS distinct_arrivals,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM call_records GROUP BY record_id HAVING count(*) > 1
"""

QUARANTINED_RECORDS_SQL = r"""
SELECT record_id, received_at, reason FROM (
  SELECT record_id, received_at,
         CASE WHEN caller_number IS NULL THEN 'null_caller'
              WHEN duration IS NULL THEN 'null_duration'
              WHEN duration < 0 THEN 'negative_duration'
              WHEN NOT coalesce(regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                                AND try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
                THEN 'bad_timestamp'
              WHEN call_type IS NULL OR call_type NOT IN ('VOICE', 'SMS', 'DATA') THEN 'bad_call_type'
              WHEN status IS NULL OR status NOT IN ('ANSWERED', 'FAILED', 'BUSY') THEN 'bad_status'
         END AS reason
  FROM call_records)
WHERE reason IS NOT NULL
"""

VALUE_PROFILE_SQL = """
SELECT column_name, value, count(*) AS records,
       coalesce(CASE WHEN column_name = 'call_type' THEN value IN ('VOICE', 'SMS', 'DATA')
                     ELSE value IN ('ANSWERED', 'FAILED', 'BUSY') END, false) AS is_valid
FROM (SELECT 'call_type' AS column_name, call_type AS value FROM call_records
      UNION ALL SELECT 'status', status FROM call_records)
GROUP BY column_name, value
"""

RATE_CALLS_SQL = """
SELECT record_id, received_at,
       CAST(round(CASE WHEN call_type = 'VOICE' THEN CAST(duration AS DECIMAL(20,4)) * 0.01
                       WHEN call_type = 'SMS' THEN CAST(0.50 AS DECIMAL(20,4))
                       ELSE CAST(data_usage_kb AS DECIMAL(20,4)) * 0.005 END, 2) AS DOUBLE) AS rated_cost
FROM call_records
"""

# White space trimmed from carrier names and numbers, no-break space included.
_EDGE = ("(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)"
         " || chr(8199) || chr(8239) || chr(65279))")

_CARRIER_CTES = f"""
, plan AS (
  SELECT prefix, carrier FROM number_prefixes WHERE regexp_full_match(prefix, '[0-9]{{3}}')
), names AS (
  SELECT lower(trim(carrier, {_EDGE})) AS k, min(carrier) AS carrier FROM plan GROUP BY 1
)
"""

CARRIER_PREFIX_MISMATCHES_SQL = CLEAN_CTE + _CARRIER_CTES + f"""
, r AS (
  SELECT trim(caller_number, {_EDGE}) AS num, caller_operator
  FROM clean_calls WHERE caller_operator IS NOT NULL
)
SELECT r.num AS caller_number,
       coalesce(names.carrier, trim(r.caller_operator, {_EDGE})) AS recorded_carrier,
       plan.carrier AS expected_carrier, count(*) AS records
FROM r JOIN plan ON substr(r.num, 1, 3) = plan.prefix
LEFT JOIN names ON names.k = lower(trim(r.caller_operator, {_EDGE}))
WHERE regexp_full_match(r.num, '[0-9]{{10}}')
  AND lower(trim(r.caller_operator, {_EDGE})) <> lower(trim(plan.carrier, {_EDGE}))
GROUP BY 1, 2, 3
"""

_RERATED_CTE = CLEAN_CTE + _CARRIER_CTES + f"""
, periods AS (
  SELECT tariff_id, carrier, call_type, rate, valid_from,
         lead(valid_from) OVER (PARTITION BY carrier, call_type ORDER BY valid_from, tariff_id) AS valid_to
  FROM tariff_rates
), rerated AS (
  SELECT c.record_id, c.received_at, c.call_date, n.carrier, c.call_type, t.tariff_id,
         CAST(round(t.rate * CAST(CASE c.call_type WHEN 'VOICE' THEN c.duration WHEN 'SMS' THEN 1
                                                   WHEN 'DATA' THEN c.data_usage_kb END
                                  AS DECIMAL(12,0)), 2) AS DOUBLE) AS rated_cost,
         c.cost, c.caller_number
  FROM clean_calls c
  LEFT JOIN names n ON n.k = lower(trim(c.caller_operator, {_EDGE}))
  LEFT JOIN periods t ON t.carrier = n.carrier AND t.call_type = c.call_type
       AND t.valid_from <= c.call_date AND (t.valid_to IS NULL OR c.call_date < t.valid_to)
)
"""

RERATE_WITH_TARIFFS_SQL = _RERATED_CTE + """
SELECT record_id, received_at, call_date, carrier, call_type, tariff_id, rated_cost FROM rerated
"""

BILLING_DISCREPANCIES_SQL = _RERATED_CTE + """
SELECT caller_number, priced_records, mismatched_records,
       charged_cents / 100.0 AS charged_total, rated_cents / 100.0 AS rated_total,
       (charged_cents - rated_cents) / 100.0 AS difference
FROM (SELECT caller_number, count(*) AS priced_records,
             count(*) FILTER (WHERE abs(cost - rated_cost) >= 0.005 - 1e-9) AS mismatched_records,
             CAST(sum(CAST(round(cost * 100) AS BIGINT)) AS BIGINT) AS charged_cents,
             CAST(sum(CAST(round(rated_cost * 100) AS BIGINT)) AS BIGINT) AS rated_cents
      FROM rerated WHERE rated_cost IS NOT NULL AND cost IS NOT NULL
      GROUP BY caller_number)
WHERE mismatched_records > 0
"""

DURATION_PERCENTILES_EXACT_SQL = CLEAN_CTE + """
SELECT call_type, max(n) AS total_calls,
       CAST(max(duration) FILTER (WHERE rn = (n * 50 + 99) // 100) AS INTEGER) AS median_duration,
       CAST(max(duration) FILTER (WHERE rn = (n * 95 + 99) // 100) AS INTEGER) AS p95_duration
FROM (SELECT call_type, duration,
             row_number() OVER (PARTITION BY call_type ORDER BY duration) AS rn,
             count(*) OVER (PARTITION BY call_type) AS n
      FROM clean_calls)
GROUP BY call_type
"""

RECIPROCAL_PAIRS_SQL = CLEAN_CTE + """
SELECT least(caller_number, callee_number) AS number_a,
       greatest(caller_number, callee_number) AS number_b,
       count(*) FILTER (WHERE caller_number < callee_number) AS calls_a_to_b,
       count(*) FILTER (WHERE caller_number > callee_number) AS calls_b_to_a
FROM clean_calls
WHERE caller_number IS NOT NULL AND callee_number IS NOT NULL AND caller_number <> callee_number
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE caller_number < callee_number) > 0
   AND count(*) FILTER (WHERE caller_number > callee_number) > 0
"""

CALL_GRAPH_DEGREES_SQL = CLEAN_CTE + """
, both_ AS (
  SELECT caller_number AS src, callee_number AS dst FROM clean_calls
  WHERE caller_number IS NOT NULL AND callee_number IS NOT NULL
), nodes AS (
  SELECT src AS number FROM both_ UNION SELECT dst FROM both_
), e AS (SELECT * FROM both_ WHERE src <> dst)
SELECT n.number,
       (SELECT count(DISTINCT dst) FROM e WHERE e.src = n.number) AS out_degree,
       (SELECT count(DISTINCT src) FROM e WHERE e.dst = n.number) AS in_degree,
       (SELECT count(*) FROM e WHERE e.src = n.number) AS out_calls,
       (SELECT count(*) FROM e WHERE e.dst = n.number) AS in_calls
FROM nodes n
"""
