r'''Plain-SQL statements (DuckDB dialect) that compute what the jobs compute.

They read the input tables registered as views under their own names
(log_lines, ip_ranges, hot_events, cold_events, profiles) and use the jobs'
default parameters. They are an independent statement of each result, written
from the column rules rather than from the Spark code, and the tests compare
every job with its statement. Approximate results (sketches, percentiles) and
results that leave a choice open have no statement.
'''

# Valid events of the log: the four parsing steps as common table expressions.
VALID_EVENTS_CTE = r"""
tokens AS (
  SELECT seq, value, received_at, string_split(value, ' ') AS tok
  FROM log_lines WHERE value IS NOT NULL
),
extracted AS (
  SELECT seq, value, received_at,
         substr(tok[4] || ' ' || tok[5], 2, length(tok[4] || ' ' || tok[5]) - 2) AS time,
         tok[1] AS ip, replace(tok[12], '"', '') AS url, tok[10] AS traffic
  FROM tokens WHERE len(tok) >= 12
),
on_site AS (
  SELECT * FROM extracted
  WHERE regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#@]*@)?www\.example\.com(:[0-9]*)?([/?#].*)?$')
    AND NOT regexp_matches(url, '[\x00-\x20"<>\\^`{|}\[\]]')
    AND NOT regexp_matches(url, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
    AND NOT regexp_matches(url, '#.*#')
),
unblocked AS (SELECT * FROM on_site WHERE ip <> '10.100.0.1'),
typed AS (
  SELECT seq, value, received_at, url, ip,
    CASE WHEN regexp_matches(traffic, '^[+-]?[0-9]+$') THEN TRY_CAST(traffic AS INTEGER) END AS traffic,
    CASE WHEN regexp_matches(time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
           THEN TRY_CAST(time AS TIMESTAMP)
         WHEN regexp_matches(time, '^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$')
           THEN try_strptime(substr(time, 1, 20), '%d/%b/%Y:%H:%M:%S') END AS time,
    string_split(regexp_replace(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1),
                                '^/', ''), '/') AS parts
  FROM unblocked
),
valid AS (
  SELECT seq, value, received_at, url,
    CASE WHEN len(parts) >= 2 THEN parts[1] ELSE '' END AS cms_type,
    COALESCE(CASE WHEN len(parts) >= 2 AND regexp_matches(parts[2], '^[+-]?[0-9]+$')
                  THEN TRY_CAST(parts[2] AS INTEGER) END, -1) AS cms_id,
    traffic, ip, time, len(parts) AS path_parts
  FROM typed WHERE traffic IS NOT NULL AND time IS NOT NULL
),
first_events AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY ip, time ORDER BY seq) = 1
)
"""

# The event view at the boundary 2024-02-01.
EVENT_VIEW_CTE = """
event_view AS (
  SELECT url, cms_type, cms_id, traffic, ip, time FROM hot_events
  WHERE time >= TIMESTAMP '2024-02-01 00:00:00'
  UNION ALL
  SELECT url, cms_type, cms_id, traffic, ip, time FROM cold_events
  WHERE time < TIMESTAMP '2024-02-01 00:00:00'
    AND year = year(time) AND month = month(time) AND day = day(time)
)
"""

# Province of every address of a table `addresses(ip)`.
REGION_CTE = r"""
numbered AS (
  SELECT ip,
    CASE WHEN regexp_matches(ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$')
          AND regexp_extract(ip, '^([0-9]{1,3})\.', 1)::BIGINT <= 255
          AND regexp_extract(ip, '^[0-9]{1,3}\.([0-9]{1,3})\.', 1)::BIGINT <= 255
          AND regexp_extract(ip, '^[0-9]{1,3}\.[0-9]{1,3}\.([0-9]{1,3})\.', 1)::BIGINT <= 255
          AND regexp_extract(ip, '\.([0-9]{1,3})$', 1)::BIGINT <= 255
    THEN regexp_extract(ip, '^([0-9]{1,3})\.', 1)::BIGINT * 16777216
       + regexp_extract(ip, '^[0-9]{1,3}\.([0-9]{1,3})\.', 1)::BIGINT * 65536
       + regexp_extract(ip, '^[0-9]{1,3}\.[0-9]{1,3}\.([0-9]{1,3})\.', 1)::BIGINT * 256
       + regexp_extract(ip, '\.([0-9]{1,3})$', 1)::BIGINT END AS ip_number
  FROM addresses
),
located AS (
  SELECT n.ip, n.ip_number,
         COALESCE(NULLIF(string_split(r.region, '|')[3], '0'), '') AS city
  FROM numbered n LEFT JOIN ip_ranges r ON n.ip_number BETWEEN r.start_ip AND r.end_ip
)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


LOG_RECORDS_SQL = "SELECT seq, value, received_at FROM log_lines"

EXTRACTED_FIELDS_SQL = _with(VALID_EVENTS_CTE) + "SELECT seq, time, ip, url, traffic FROM extracted"
ON_SITE_FIELDS_SQL = _with(VALID_EVENTS_CTE) + "SELECT seq, time, ip, url, traffic FROM on_site"
UNBLOCKED_FIELDS_SQL = _with(VALID_EVENTS_CTE) + "SELECT seq, time, ip, url, traffic FROM unblocked"
TYPED_EVENTS_SQL = (_with(VALID_EVENTS_CTE)
                    + "SELECT seq, url, cms_type, cms_id, traffic, ip, time FROM valid")

HOT_ADMISSION_SQL = _with(VALID_EVENTS_CTE) + """
SELECT ip, time, seq,
       time >= TIMESTAMP '2024-02-01 00:00:00' AND time < TIMESTAMP '2024-04-01 00:00:00' AS admitted
FROM first_events
"""

BATCH_INGEST_EVENTS_SQL = _with(VALID_EVENTS_CTE) + """
SELECT url, cms_type, cms_id, traffic, ip, time,
       CAST(year(time) AS SMALLINT) AS year, CAST(month(time) AS SMALLINT) AS month,
       CAST(day(time) AS SMALLINT) AS day
FROM first_events
"""

INGEST_DIAGNOSTICS_SQL = _with(VALID_EVENTS_CTE, """
records AS (SELECT DISTINCT seq, value FROM log_lines),
checked AS (
  SELECT r.seq, r.value,
    CASE WHEN r.value IS NULL THEN 'null_value'
         WHEN e.seq IS NULL THEN 'short_line'
         WHEN o.seq IS NULL THEN 'off_site_referer'
         WHEN u.seq IS NULL THEN 'blocked_address'
         WHEN t.traffic IS NULL THEN 'bad_size'
         WHEN t.time IS NULL THEN 'bad_time' END AS reason
  FROM records r
  LEFT JOIN (SELECT DISTINCT seq FROM extracted) e ON e.seq = r.seq
  LEFT JOIN (SELECT DISTINCT seq FROM on_site) o ON o.seq = r.seq
  LEFT JOIN (SELECT DISTINCT seq FROM unblocked) u ON u.seq = r.seq
  LEFT JOIN (SELECT DISTINCT seq, traffic, time FROM typed) t ON t.seq = r.seq
),
valid_once AS (SELECT DISTINCT seq, value, cms_type, cms_id, time, path_parts FROM valid)
""") + """
SELECT seq, value, reason, true AS dropped FROM checked WHERE reason IS NOT NULL
UNION ALL SELECT seq, value, 'short_path', false FROM valid_once WHERE path_parts < 2
UNION ALL SELECT seq, value, 'unknown_type', false FROM valid_once
  WHERE path_parts >= 2 AND cms_type NOT IN ('video', 'code', 'learn', 'article')
UNION ALL SELECT seq, value, 'bad_id', false FROM valid_once WHERE path_parts >= 2 AND cms_id = -1
UNION ALL SELECT seq, value, 'refused_range', true FROM valid_once
  WHERE NOT (time >= TIMESTAMP '2024-02-01 00:00:00' AND time < TIMESTAMP '2024-04-01 00:00:00')
"""

DUPLICATE_EVENTS_SQL = _with(VALID_EVENTS_CTE) + """
SELECT ip, time, count(DISTINCT seq) AS records, min(seq) AS kept_seq,
       count(DISTINCT (url, cms_type, cms_id, traffic)) > 1 AS differing
FROM valid GROUP BY ip, time HAVING count(DISTINCT seq) >= 2
"""

HEAVY_HITTERS_SQL = """
WITH counts AS (
  SELECT split_part(value, ' ', 1) AS ip, count(DISTINCT seq) AS lines
  FROM log_lines WHERE value IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, ip) AS INTEGER) AS rank, ip, lines
FROM counts ORDER BY lines DESC, ip LIMIT 20
"""

REFERER_HOSTS_SQL = _with(VALID_EVENTS_CTE, r"""
hosts AS (
  SELECT seq,
    CASE WHEN regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#@]*@)?[A-Za-z0-9.-]+(:[0-9]*)?([/?#].*)?$')
          AND NOT regexp_matches(url, '[\x00-\x20"<>\\^`{|}\[\]]')
          AND NOT regexp_matches(url, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
          AND NOT regexp_matches(url, '#.*#')
         THEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#@]*@)?([A-Za-z0-9.-]+)', 2) END AS host
  FROM extracted
)""") + """
SELECT host, count(DISTINCT seq) AS lines, COALESCE(host = 'www.example.com', false) AS kept
FROM hosts GROUP BY host
"""

LATE_ARRIVALS_SQL = _with(VALID_EVENTS_CTE, """
lags AS (
  SELECT seq, CAST(timezone('UTC', received_at) AS DATE) AS received_day,
         epoch(received_at) - epoch(time) AS lag
  FROM valid
)""") + """
SELECT received_day,
  CASE WHEN lag < 0 THEN 'ahead' WHEN lag < 60 THEN 'under_1m' WHEN lag < 3600 THEN 'under_1h'
       WHEN lag < 86400 THEN 'under_1d' WHEN lag < 604800 THEN 'under_7d' ELSE 'over_7d' END AS bucket,
  count(DISTINCT seq) AS events
FROM lags GROUP BY 1, 2
"""

INGEST_QUALITY_SQL = _with(VALID_EVENTS_CTE, """
records AS (
  SELECT seq, any_value(value) AS value, CAST(timezone('UTC', any_value(received_at)) AS DATE) AS received_day,
         count(*) AS rows
  FROM log_lines GROUP BY seq
),
checked AS (
  SELECT r.seq, r.received_day, r.rows,
    CASE WHEN r.value IS NULL THEN 'null_value'
         WHEN r.seq NOT IN (SELECT seq FROM extracted) THEN 'short_line'
         WHEN r.seq NOT IN (SELECT seq FROM on_site) THEN 'off_site_referer'
         WHEN r.seq NOT IN (SELECT seq FROM unblocked) THEN 'blocked_address'
         WHEN r.seq IN (SELECT seq FROM typed WHERE traffic IS NULL) THEN 'bad_size'
         WHEN r.seq IN (SELECT seq FROM typed WHERE time IS NULL) THEN 'bad_time' END AS reason
  FROM records r
),
kept AS (
  SELECT r.received_day, count(*) AS new_keys
  FROM (SELECT DISTINCT seq FROM first_events) f JOIN records r ON r.seq = f.seq GROUP BY 1
)""") + """
SELECT c.received_day, count(*) AS records, sum(c.rows) - count(*) AS copies,
  count(*) FILTER (WHERE reason = 'null_value') AS null_value,
  count(*) FILTER (WHERE reason = 'short_line') AS short_line,
  count(*) FILTER (WHERE reason = 'off_site_referer') AS off_site_referer,
  count(*) FILTER (WHERE reason = 'blocked_address') AS blocked_address,
  count(*) FILTER (WHERE reason = 'bad_size') AS bad_size,
  count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
  count(*) FILTER (WHERE reason IS NULL) AS events,
  COALESCE(any_value(k.new_keys), 0) AS new_keys
FROM checked c LEFT JOIN kept k ON k.received_day = c.received_day
GROUP BY c.received_day
"""

PUBLISH_RECORDS_SQL = """
SELECT 'weblogs' AS topic, CAST(NULL AS VARCHAR) AS key, value FROM log_lines WHERE value IS NOT NULL
"""

SHARD_AND_RETIME_SQL = """
WITH lines AS (
  SELECT value, row_number() OVER (ORDER BY seq) - 1 AS position,
         count(*) OVER () AS n FROM log_lines WHERE value IS NOT NULL
),
placed AS (
  SELECT value, n // 3 AS m, CAST(position // (n // 3) AS INTEGER) AS shard,
         position % (n // 3) AS pos, greatest(1, (n // 3) // 7776000) AS r
  FROM lines WHERE position < (n // 3) * 3
),
clocked AS (
  SELECT shard, pos, value, string_split(value, ' ') AS tok,
         TIMESTAMP '2024-03-01 00:00:00' + to_seconds(pos // r) AS clock FROM placed
)
SELECT shard, pos,
  CASE WHEN len(tok) >= 5 THEN array_to_string(
    list_transform(list_zip(tok, range(0, len(tok))),
      lambda x: CASE WHEN x[2] = 3 THEN '[' || strftime(clock, '%Y-%m-%d')
                WHEN x[2] = 4 THEN strftime(clock, '%H:%M:%S') || ']' ELSE x[1] END), ' ')
  ELSE value END AS value
FROM clocked
"""

IP_REGIONS_SQL = _with("addresses AS (SELECT DISTINCT ip FROM hot_events)", REGION_CTE) + \
    "SELECT ip, ip_number, city FROM located"

IP_RANGES_CHECK_SQL = """
WITH checks AS (
  SELECT start_ip, end_ip, region, 'reversed' AS reason FROM ip_ranges WHERE start_ip > end_ip
  UNION ALL
  SELECT start_ip, end_ip, region, 'out_of_space' FROM ip_ranges
  WHERE start_ip < 0 OR end_ip < 0 OR start_ip > 4294967295 OR end_ip > 4294967295
  UNION ALL
  SELECT start_ip, end_ip, region, 'bad_region' FROM ip_ranges
  WHERE region IS NULL OR len(string_split(region, '|')) <> 5
  UNION ALL
  SELECT DISTINCT a.start_ip, a.end_ip, a.region, 'overlap' FROM ip_ranges a JOIN ip_ranges b
    ON a.start_ip <= b.end_ip AND b.start_ip <= a.end_ip
   AND (a.start_ip, a.end_ip, a.region) IS DISTINCT FROM (b.start_ip, b.end_ip, b.region)
  WHERE a.start_ip <= a.end_ip AND b.start_ip <= b.end_ip
)
SELECT * FROM checks
"""

PROFILES_FROM_EVENTS_SQL = _with(EVENT_VIEW_CTE, "addresses AS (SELECT DISTINCT ip FROM event_view)",
                                 REGION_CTE) + """
SELECT l.ip, l.city, CAST(min(v.time) AS DATE) AS register_day
FROM located l JOIN event_view v ON v.ip = l.ip GROUP BY l.ip, l.city
"""

FIRST_SEEN_SQL = _with(VALID_EVENTS_CTE, """
firsts AS (SELECT ip, CAST(arg_min(time, seq) AS DATE) AS register_day FROM valid GROUP BY ip)""",
                       "addresses AS (SELECT ip FROM firsts)", REGION_CTE) + """
SELECT f.ip, l.city, f.register_day FROM firsts f JOIN located l ON l.ip = f.ip
"""

INSERT_PROFILES_SQL = _with(VALID_EVENTS_CTE, """
firsts AS (SELECT ip, CAST(arg_min(time, seq) AS DATE) AS register_day FROM valid GROUP BY ip),
fresh AS (SELECT * FROM firsts WHERE ip NOT IN (SELECT ip FROM profiles))""",
                            "addresses AS (SELECT ip FROM fresh)", REGION_CTE) + """
SELECT ip, city, register_day FROM profiles
UNION ALL
SELECT f.ip, l.city, f.register_day FROM fresh f JOIN located l ON l.ip = f.ip
"""

INSERT_EVENTS_SQL = _with(VALID_EVENTS_CTE) + """
SELECT ip, time, url, cms_type, cms_id, traffic FROM first_events
WHERE time >= TIMESTAMP '2024-02-01 00:00:00' AND time < TIMESTAMP '2024-04-01 00:00:00'
  AND (ip, time) NOT IN (SELECT (ip, time) FROM hot_events)
"""

STREAM_INGEST_SQL = _with(VALID_EVENTS_CTE) + """
SELECT ip, time, url, cms_type, cms_id, traffic FROM hot_events
UNION ALL
SELECT ip, time, url, cms_type, cms_id, traffic FROM first_events
WHERE time >= TIMESTAMP '2024-02-01 00:00:00' AND time < TIMESTAMP '2024-04-01 00:00:00'
  AND (ip, time) NOT IN (SELECT (ip, time) FROM hot_events)
"""

STREAM_ENRICHED_SQL = _with(VALID_EVENTS_CTE) + """
SELECT f.url, f.cms_type, f.cms_id, f.traffic, f.ip, p.city, p.register_day, f.time
FROM first_events f JOIN profiles p ON p.ip = f.ip
"""

STREAM_DAILY_COUNTS_SQL = _with(VALID_EVENTS_CTE) + """
SELECT CAST(time AS DATE) AS day, cms_type, count(*) AS events FROM first_events GROUP BY 1, 2
"""

STREAM_FREQUENT_VIDEO_SQL = _with(VALID_EVENTS_CTE, """
video AS (
  SELECT ip, seq, row_number() OVER (PARTITION BY ip ORDER BY seq) AS k FROM first_events
  WHERE cms_type = 'video' AND time >= TIMESTAMP '2024-01-01 00:00:00' AND time < TIMESTAMP '2025-01-01 00:00:00'
)""") + "SELECT ip, seq AS reached_seq FROM video WHERE k = 100"

EVENT_VIEW_SQL = _with(EVENT_VIEW_CTE) + "SELECT * FROM event_view"

YEAR_TO_DATE_SQL = _with(EVENT_VIEW_CTE) + """
SELECT * FROM event_view
WHERE time >= TIMESTAMP '2024-01-01 00:00:00' AND time < TIMESTAMP '2024-03-15 00:00:00'
"""

TIME_RANGE_SQL = _with(EVENT_VIEW_CTE) + """
SELECT * FROM event_view
WHERE time >= TIMESTAMP '2024-01-15 00:00:00' AND time < TIMESTAMP '2024-02-15 00:00:00'
"""

ENRICHED_SQL = _with(EVENT_VIEW_CTE) + """
SELECT e.url, e.cms_type, e.cms_id, e.traffic, e.ip, p.city, p.register_day, e.time
FROM event_view e JOIN profiles p ON p.ip = e.ip
"""

ADVANCED_VIEW_SQL = """
SELECT url, cms_type, cms_id, traffic, ip, time FROM hot_events WHERE time >= TIMESTAMP '2024-03-01 00:00:00'
UNION ALL
SELECT url, cms_type, cms_id, traffic, ip, time FROM cold_events WHERE time < TIMESTAMP '2024-03-01 00:00:00'
  AND year = year(time) AND month = month(time) AND day = day(time)
"""

ARCHIVE_MONTH_SQL = """
SELECT url, cms_type, cms_id, traffic, ip, time,
       CAST(year(time) AS SMALLINT) AS year, CAST(month(time) AS SMALLINT) AS month,
       CAST(day(time) AS SMALLINT) AS day
FROM hot_events
WHERE time >= TIMESTAMP '2024-02-01 00:00:00' AND time < TIMESTAMP '2024-03-01 00:00:00'
  AND (ip, time) NOT IN (SELECT (ip, time) FROM cold_events
                         WHERE time >= TIMESTAMP '2024-02-01 00:00:00' AND time < TIMESTAMP '2024-03-01 00:00:00')
"""

ROLL_MONTH_SQL = """
SELECT url, cms_type, cms_id, traffic, ip, time, year, month, day FROM cold_events
WHERE time >= TIMESTAMP '2024-02-01 00:00:00' AND time < TIMESTAMP '2024-03-01 00:00:00'
UNION ALL
""" + ARCHIVE_MONTH_SQL

SHIFT_HOT_WINDOW_SQL = """
SELECT ip, time, url, cms_type, cms_id, traffic FROM hot_events WHERE time >= TIMESTAMP '2024-03-01 00:00:00'
"""

CATCH_UP_SQL = """
WITH months AS (SELECT * FROM (VALUES (DATE '2024-02-01', DATE '2024-03-01'),
                                      (DATE '2024-03-01', DATE '2024-04-01')) m(s, e)),
hot AS (SELECT m.s, count(h.ip) AS hot_rows FROM months m LEFT JOIN hot_events h
        ON h.time >= m.s AND h.time < m.e GROUP BY m.s),
cold_before AS (SELECT m.s, count(c.ip) AS n FROM months m LEFT JOIN cold_events c
        ON c.time >= m.s AND c.time < m.e GROUP BY m.s),
copied AS (
  SELECT m.s, count(h.ip) AS copied FROM months m LEFT JOIN hot_events h
    ON h.time >= m.s AND h.time < m.e
   AND NOT EXISTS (SELECT 1 FROM cold_events c2
                   WHERE c2.ip = h.ip AND c2.time = h.time AND c2.time >= m.s AND c2.time < m.e)
  GROUP BY m.s)
SELECT hot.s AS month_start, hot.hot_rows, copied.copied, cold_before.n + copied.copied AS cold_rows
FROM hot JOIN copied ON copied.s = hot.s JOIN cold_before ON cold_before.s = hot.s
"""

PARTITION_STATS_SQL = """
SELECT year, month, day, count(*) AS rows FROM cold_events WHERE year = 2024 AND month = 1
GROUP BY year, month, day
"""

RECONCILIATION_SQL = """
SELECT DISTINCT ip, time FROM hot_events
WHERE time >= TIMESTAMP '2024-02-01 00:00:00' AND time < TIMESTAMP '2024-03-01 00:00:00'
  AND (ip, time) NOT IN (SELECT (ip, time) FROM cold_events)
"""

PARTITION_CONSISTENCY_SQL = """
SELECT year, month, day, ip, time, CAST(time AS DATE) AS time_day FROM cold_events
WHERE year <> year(time) OR month <> month(time) OR day <> day(time)
"""

DAILY_ACTIVE_VISITORS_SQL = _with(EVENT_VIEW_CTE) + """
SELECT CAST(time AS DATE) AS day, count(DISTINCT ip) AS visitors FROM event_view GROUP BY 1
"""

DAILY_TRAFFIC_SQL = _with(EVENT_VIEW_CTE) + """
SELECT CAST(time AS DATE) AS day, cms_type, count(*) AS events, count(DISTINCT ip) AS visitors,
       CAST(sum(traffic) AS BIGINT) AS traffic
FROM event_view GROUP BY 1, 2
"""

MONTHLY_COUNTS_SQL = _with(EVENT_VIEW_CTE) + """
SELECT CAST(date_trunc('month', time) AS DATE) AS month_start, count(*) AS events,
       count(DISTINCT ip) AS visitors FROM event_view GROUP BY 1
"""

TOP_CONTENT_SQL = _with(EVENT_VIEW_CTE, """
visits AS (
  SELECT CAST(date_trunc('month', time) AS DATE) AS month_start, cms_type, cms_id, count(*) AS visits
  FROM event_view WHERE cms_type IN ('video', 'code', 'learn', 'article') AND cms_id <> -1
  GROUP BY 1, 2, 3
)""") + """
SELECT month_start, cms_type, CAST(rank AS INTEGER) AS rank, cms_id, visits FROM (
  SELECT *, row_number() OVER (PARTITION BY month_start, cms_type ORDER BY visits DESC, cms_id) AS rank
  FROM visits) WHERE rank <= 10
"""

PROVINCE_VISITORS_SQL = _with(EVENT_VIEW_CTE) + """
SELECT p.city, count(DISTINCT e.ip) AS visitors, count(*) AS events
FROM event_view e JOIN profiles p ON p.ip = e.ip GROUP BY p.city
"""

PROVINCE_ROLLUP_SQL = _with(EVENT_VIEW_CTE, """
enriched AS (SELECT p.city, e.cms_type, e.traffic FROM event_view e JOIN profiles p ON p.ip = e.ip)""") + """
SELECT 'city_type' AS level, city, cms_type, count(*) AS events, CAST(sum(traffic) AS BIGINT) AS traffic
FROM enriched GROUP BY city, cms_type
UNION ALL
SELECT 'city', city, NULL, count(*), CAST(sum(traffic) AS BIGINT) FROM enriched GROUP BY city
UNION ALL
SELECT 'all', NULL, NULL, count(*), CAST(sum(traffic) AS BIGINT) FROM enriched
"""

HOURLY_PROFILE_SQL = _with(EVENT_VIEW_CTE) + """
SELECT CAST(hour(time) AS INTEGER) AS hour, count(*) AS events, avg(traffic) AS avg_traffic
FROM event_view GROUP BY 1
"""

NEW_VISITOR_DAILY_SQL = """
SELECT register_day, count(*) AS new_visitors,
       CAST(sum(count(*)) OVER (ORDER BY register_day) AS BIGINT) AS total_visitors
FROM profiles GROUP BY register_day
"""

ACTIVITY_SUMMARY_SQL = _with(EVENT_VIEW_CTE) + """
SELECT ip, min(time) AS first_time, max(time) AS last_time, count(*) AS events,
       count(DISTINCT CAST(time AS DATE)) AS active_days,
       count(*) FILTER (WHERE cms_type = 'video') AS video_events,
       CAST(sum(traffic) AS BIGINT) AS traffic
FROM event_view GROUP BY ip
"""

UNKNOWN_TYPES_SQL = _with(EVENT_VIEW_CTE) + """
SELECT cms_type, count(*) AS events, count(DISTINCT ip) AS visitors FROM event_view
WHERE cms_type <> '' AND cms_type NOT IN ('video', 'code', 'learn', 'article') GROUP BY cms_type
"""

PROFILE_COVERAGE_SQL = _with(EVENT_VIEW_CTE) + """
SELECT CAST(e.time AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE p.ip IS NULL) AS events_without_profile,
       count(DISTINCT e.ip) FILTER (WHERE p.ip IS NULL) AS addresses_without_profile
FROM event_view e LEFT JOIN profiles p ON p.ip = e.ip GROUP BY 1
"""

VISIT_COUNTS_SQL = _with(EVENT_VIEW_CTE) + """
SELECT ip, count(*) AS events, count(*) FILTER (WHERE cms_type = 'video') AS video_events
FROM event_view WHERE time >= TIMESTAMP '2024-01-01 00:00:00' AND time < TIMESTAMP '2024-03-15 00:00:00'
GROUP BY ip
"""

FREQUENT_VIDEO_TAG_SQL = _with(EVENT_VIEW_CTE) + """
SELECT ip, CAST(2024 AS SMALLINT) AS year, CAST(3 AS SMALLINT) AS month, CAST(15 AS SMALLINT) AS day
FROM event_view
WHERE time >= TIMESTAMP '2024-01-01 00:00:00' AND time < TIMESTAMP '2024-03-15 00:00:00' AND cms_type = 'video'
GROUP BY ip HAVING count(*) >= 100
"""

FREQUENT_VIDEO_UNBOUNDED_SQL = """
WITH reads AS (
  SELECT ip, cms_type FROM cold_events WHERE year = 2024
  UNION ALL
  SELECT ip, cms_type FROM hot_events WHERE time < TIMESTAMP '2024-03-15 00:00:00'
)
SELECT ip, CAST(2024 AS SMALLINT) AS year, CAST(3 AS SMALLINT) AS month, CAST(15 AS SMALLINT) AS day
FROM reads WHERE cms_type = 'video' GROUP BY ip HAVING count(*) >= 100
"""

NEW_VISITOR_TAG_SQL = """
SELECT ip, CAST(2024 AS SMALLINT) AS year, CAST(3 AS SMALLINT) AS month, CAST(15 AS SMALLINT) AS day
FROM profiles WHERE register_day BETWEEN DATE '2024-03-08' AND DATE '2024-03-14'
"""

FREQUENT_VIDEO_BACKFILL_SQL = _with(EVENT_VIEW_CTE, """
days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2024-03-01', DATE '2024-03-16', INTERVAL 1 DAY) t(d))""") + """
SELECT e.ip, CAST(year(d.d) AS SMALLINT) AS year, CAST(month(d.d) AS SMALLINT) AS month,
       CAST(day(d.d) AS SMALLINT) AS day
FROM days d JOIN event_view e
  ON e.time >= make_timestamp(year(d.d), 1, 1, 0, 0, 0) AND e.time < CAST(d.d AS TIMESTAMP)
WHERE e.cms_type = 'video'
GROUP BY e.ip, d.d HAVING count(*) >= 100
"""

NEW_VISITOR_BACKFILL_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2024-02-01', DATE '2024-03-16', INTERVAL 1 DAY) t(d))
SELECT p.ip, CAST(year(d.d) AS SMALLINT) AS year, CAST(month(d.d) AS SMALLINT) AS month,
       CAST(day(d.d) AS SMALLINT) AS day
FROM days d JOIN profiles p ON p.register_day >= d.d - 7 AND p.register_day <= d.d - 1
"""

TAG_CHANGES_SQL = _with(EVENT_VIEW_CTE, """
video AS (
  SELECT 'frequent_video' AS tag, ip, DATE '2024-03-15' AS d FROM event_view
  WHERE time >= TIMESTAMP '2024-01-01 00:00:00' AND time < TIMESTAMP '2024-03-15 00:00:00' AND cms_type = 'video'
  GROUP BY ip HAVING count(*) >= 100
  UNION ALL
  SELECT 'frequent_video', ip, DATE '2024-03-14' FROM event_view
  WHERE time >= TIMESTAMP '2024-01-01 00:00:00' AND time < TIMESTAMP '2024-03-14 00:00:00' AND cms_type = 'video'
  GROUP BY ip HAVING count(*) >= 100
),
fresh AS (
  SELECT 'new_visitors' AS tag, ip, DATE '2024-03-15' AS d FROM profiles
  WHERE register_day BETWEEN DATE '2024-03-08' AND DATE '2024-03-14'
  UNION ALL
  SELECT 'new_visitors', ip, DATE '2024-03-14' FROM profiles
  WHERE register_day BETWEEN DATE '2024-03-07' AND DATE '2024-03-13'
),
members AS (SELECT * FROM video UNION ALL SELECT * FROM fresh)""") + """
SELECT tag, ip, CASE WHEN max(d) = DATE '2024-03-15' THEN 'joined' ELSE 'left' END AS change
FROM members GROUP BY tag, ip HAVING count(DISTINCT d) = 1
"""

TAG_MATRIX_SQL = _with(EVENT_VIEW_CTE, """
video AS (
  SELECT ip FROM event_view
  WHERE time >= TIMESTAMP '2024-01-01 00:00:00' AND time < TIMESTAMP '2024-03-15 00:00:00' AND cms_type = 'video'
  GROUP BY ip HAVING count(*) >= 100
),
fresh AS (SELECT ip FROM profiles WHERE register_day BETWEEN DATE '2024-03-08' AND DATE '2024-03-14')""") + """
SELECT ip, bool_or(f) AS frequent_video, bool_or(n) AS new_visitor FROM (
  SELECT ip, true AS f, false AS n FROM video UNION ALL SELECT ip, false, true FROM fresh) GROUP BY ip
"""

SESSIONS_SQL = _with(EVENT_VIEW_CTE, """
marked AS (
  SELECT ip, time, cms_type,
    CASE WHEN lag(time) OVER (PARTITION BY ip ORDER BY time) IS NULL
           OR time > lag(time) OVER (PARTITION BY ip ORDER BY time) + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
  FROM event_view
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY time, opens DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM marked
)""") + """
SELECT ip, min(time) AS session_start, max(time) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE cms_type = 'video') AS video_events
FROM numbered GROUP BY ip, s
"""

STREAKS_SQL = _with(EVENT_VIEW_CTE, """
days AS (SELECT DISTINCT ip, CAST(time AS DATE) AS d FROM event_view),
runs AS (
  SELECT ip, d - CAST(row_number() OVER (PARTITION BY ip ORDER BY d) AS INTEGER) AS g, d FROM days
),
lengths AS (SELECT ip, g, count(*) AS len, min(d) AS start FROM runs GROUP BY ip, g)""") + """
SELECT ip, CAST(len AS INTEGER) AS streak_days, start AS streak_start FROM (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY len DESC, start) AS k FROM lengths) WHERE k = 1
"""

COHORT_RETENTION_SQL = _with(EVENT_VIEW_CTE, """
cohorts AS (SELECT ip, CAST(date_trunc('week', register_day) AS DATE) AS cohort_week FROM profiles),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY 1),
grid AS (
  SELECT cohort_week, cohort_size, CAST(o AS INTEGER) AS week_offset
  FROM sizes, range(0, 1000) t(o)
  WHERE cohort_week + CAST(7 * o AS INTEGER) < DATE '2024-03-15'
),
active AS (
  SELECT c.cohort_week,
         CAST((CAST(date_trunc('week', e.time) AS DATE) - c.cohort_week) / 7 AS INTEGER) AS week_offset,
         count(DISTINCT e.ip) AS active_visitors
  FROM event_view e JOIN cohorts c ON c.ip = e.ip
  GROUP BY 1, 2
)""") + """
SELECT g.cohort_week, g.week_offset, g.cohort_size, COALESCE(a.active_visitors, 0) AS active_visitors
FROM grid g LEFT JOIN active a ON a.cohort_week = g.cohort_week AND a.week_offset = g.week_offset
"""

UPLOADER_QUALITY_SQL = _with(VALID_EVENTS_CTE, """
records AS (
  SELECT uploader, seq, count(*) AS rows,
         CAST(timezone('UTC', any_value(received_at)) AS DATE) AS received_day
  FROM log_lines GROUP BY uploader, seq
),
valid_seq AS (SELECT DISTINCT seq FROM valid)""") + """
SELECT r.uploader, r.received_day, count(*) AS records, sum(r.rows) - count(*) AS copies,
       count(*) FILTER (WHERE v.seq IS NULL) AS dropped, count(*) FILTER (WHERE v.seq IS NOT NULL) AS events
FROM records r LEFT JOIN valid_seq v ON v.seq = r.seq GROUP BY 1, 2
"""

REFERER_PATH_ERRORS_SQL = _with(VALID_EVENTS_CTE, """
flagged AS (
  SELECT DISTINCT seq, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path,
    CASE WHEN path_parts < 2 THEN 'short_path' END AS r1,
    CASE WHEN path_parts >= 2 AND cms_type NOT IN ('video', 'code', 'learn', 'article') THEN 'unknown_type' END AS r2,
    CASE WHEN path_parts >= 2 AND cms_id = -1 THEN 'bad_id' END AS r3
  FROM valid
),
reasons AS (
  SELECT seq, path, r1 AS reason FROM flagged WHERE r1 IS NOT NULL
  UNION ALL SELECT seq, path, r2 FROM flagged WHERE r2 IS NOT NULL
  UNION ALL SELECT seq, path, r3 FROM flagged WHERE r3 IS NOT NULL
),
counted AS (SELECT reason, path, count(DISTINCT seq) AS lines FROM reasons GROUP BY 1, 2)""") + """
SELECT reason, CAST(row_number() OVER (PARTITION BY reason ORDER BY lines DESC, path) AS INTEGER) AS rank,
       path, lines
FROM counted
"""

RECOVER_REFUSED_SQL = _with(VALID_EVENTS_CTE) + """
SELECT url, cms_type, cms_id, traffic, ip, time,
       CASE WHEN time < TIMESTAMP '2024-02-01 00:00:00' THEN 'cold' ELSE 'waiting' END AS destination
FROM first_events e
WHERE time >= TIMESTAMP '2024-04-01 00:00:00' OR time < TIMESTAMP '2024-02-01 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM cold_events c WHERE c.ip = e.ip AND c.time = e.time)
"""

REPAIR_PROFILES_SQL = _with(EVENT_VIEW_CTE, """
first_days AS (SELECT ip, CAST(min(time) AS DATE) AS first_day FROM event_view GROUP BY ip),
days AS (SELECT ip, least(register_day, first_day) AS register_day FROM profiles FULL JOIN first_days USING (ip)),
addresses AS (SELECT ip FROM days)""", REGION_CTE) + """
SELECT ip, city, register_day FROM days JOIN located USING (ip)
"""

NEXT_STEPS_SQL = _with(EVENT_VIEW_CTE, """
visits AS (
  SELECT DISTINCT ip, time, cms_type, cms_id FROM event_view
  WHERE cms_type IN ('video', 'code', 'learn', 'article') AND cms_id <> -1),
moves AS (
  SELECT time, cms_type, cms_id, lead(time) OVER w AS next_time, lead(cms_type) OVER w AS next_type, lead(cms_id) OVER w AS next_id
  FROM visits WINDOW w AS (PARTITION BY ip ORDER BY time, cms_type, cms_id)),
counted AS (
  SELECT cms_type, cms_id, next_type, next_id, count(*) AS steps FROM moves
  WHERE epoch(next_time) - epoch(time) <= 1800 AND (cms_type <> next_type OR cms_id <> next_id)
  GROUP BY ALL)""") + """
SELECT cms_type, cms_id, row_number() OVER (
         PARTITION BY cms_type, cms_id ORDER BY steps DESC, next_type, next_id)::INT AS rank, next_type, next_id, steps
FROM counted QUALIFY rank <= 10
"""

UPLOADER_LATENESS_SQL = _with(VALID_EVENTS_CTE, """
lags AS (
  SELECT DISTINCT v.seq, l.uploader, CAST(timezone('UTC', l.received_at) AS DATE) AS received_day,
         (floor(epoch(l.received_at)) - epoch(v.time))::BIGINT AS lag
  FROM valid v JOIN log_lines l USING (seq))""") + """
SELECT uploader, received_day, count(*) AS events,
       quantile_disc(lag, 0.5) AS median_lag, quantile_disc(lag, 0.95) AS p95_lag
FROM lags GROUP BY uploader, received_day
"""

ENDPOINT_HEALTH_SQL = r"""
WITH texts AS (
  SELECT DISTINCT seq, CAST(timezone('UTC', received_at) AS DATE) AS received_day, regexp_replace(value, '\r\z', '') AS text
  FROM log_lines WHERE value IS NOT NULL),
requests AS (
  SELECT received_day, string_split(text, '"')[2] AS request, string_split(text, '"')[3] AS rest, string_split(text, ' ')[-1] AS token
  FROM texts WHERE len(string_split(text, '"')) >= 3),
parts AS (
  SELECT received_day, string_split(request, ' ') AS p, string_split(rest, ' ')[2] AS status,
         CASE WHEN regexp_full_match(token, '[0-9]+\.[0-9]+') THEN token::DOUBLE END AS seconds
  FROM requests WHERE rest LIKE ' %'),
good AS (
  SELECT * FROM parts WHERE len(p) = 3 AND p[1] <> '' AND p[2] <> '' AND p[3] <> '' AND regexp_full_match(status, '[0-9]{3}'))
SELECT received_day, p[1] AS method, string_split(p[2], '?')[1] AS path, count(*) AS requests,
       count(*) FILTER (status::INT BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status::INT BETWEEN 500 AND 599) AS server_errors, quantile_disc(seconds, 0.95) AS p95_seconds
FROM good GROUP BY ALL
"""

VISITOR_FLOW_SQL = _with(EVENT_VIEW_CTE, """
stays AS (SELECT DISTINCT ip, date_trunc('month', time)::DATE AS m FROM event_view),
firsts AS (SELECT ip, min(m) AS first_month FROM stays GROUP BY ip),
steps AS (
  SELECT s.m AS month_start, CASE WHEN s.m = first_month THEN 'new' WHEN p.ip IS NOT NULL THEN 'retained' ELSE 'returned' END AS step
  FROM stays s JOIN firsts USING (ip) LEFT JOIN stays p ON p.ip = s.ip AND p.m = s.m - INTERVAL 1 MONTH
  UNION ALL
  SELECT (s.m + INTERVAL 1 MONTH)::DATE, 'lost' FROM stays s
  WHERE NOT EXISTS (SELECT 1 FROM stays n WHERE n.ip = s.ip AND n.m = s.m + INTERVAL 1 MONTH)),
months AS (SELECT unnest(generate_series(min(m)::TIMESTAMP, max(m)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month_start FROM stays)""") + """
SELECT month_start, count(*) FILTER (step <> 'lost') AS active, count(*) FILTER (step = 'new') AS new_visitors,
       count(*) FILTER (step = 'retained') AS retained, count(*) FILTER (step = 'returned') AS returned,
       count(*) FILTER (step = 'lost') AS lost
FROM months LEFT JOIN steps USING (month_start) GROUP BY month_start
"""

REQUEST_BURSTS_SQL = _with(VALID_EVENTS_CTE, r"""
timed AS (
  SELECT DISTINCT seq, ip,
    CASE WHEN regexp_matches(time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_CAST(time AS TIMESTAMP)
         WHEN regexp_matches(time, '^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$')
           THEN try_strptime(substr(time, 1, 20), '%d/%b/%Y:%H:%M:%S') END AS clock
  FROM extracted),
seconds AS (SELECT ip, clock, count(*) AS n FROM timed WHERE clock IS NOT NULL GROUP BY ip, clock),
spans AS (
  SELECT ip, clock, sum(n) OVER (PARTITION BY ip ORDER BY clock RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING) AS lines
  FROM seconds)""") + """
SELECT ip, lines::BIGINT AS peak_lines, clock AS peak_start FROM spans
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY lines DESC, clock) = 1
"""

SHARED_ADDRESSES_SQL = """
WITH parameters AS (
  SELECT DISTINCT seq, string_split(value, ' ')[1] AS ip,
         [p FOR p IN string_split(string_split(value, ' ')[13], '&') IF starts_with(p, 'uid=')][1] AS named
  FROM log_lines WHERE value IS NOT NULL),
counts AS (SELECT ip, named, count(*) AS n FROM parameters WHERE regexp_full_match(named, 'uid=[0-9]+') GROUP BY ip, named)
SELECT ip, count(*) AS accounts, sum(n)::BIGINT AS lines, max(n) AS main_account_lines FROM counts GROUP BY ip HAVING count(*) >= 2
"""

REBUILD_WAREHOUSE_SQL = _with(VALID_EVENTS_CTE, """
visitors AS (
  SELECT ip, CAST(min(time) AS DATE) AS register_day,
         count(*) FILTER (time >= TIMESTAMP '2024-02-01' AND time < TIMESTAMP '2024-04-01') AS hot_events,
         count(*) FILTER (time < TIMESTAMP '2024-02-01') AS cold_events,
         count(*) FILTER (time >= TIMESTAMP '2024-04-01') AS waiting_events,
         count(*) FILTER (cms_type = 'video' AND time >= TIMESTAMP '2024-01-01' AND time < TIMESTAMP '2024-03-22') AS videos
  FROM first_events GROUP BY ip),
addresses AS (SELECT ip FROM visitors)""", REGION_CTE) + """
SELECT ip, city, register_day, hot_events, cold_events, waiting_events, videos >= 100 AS frequent_video,
       register_day BETWEEN DATE '2024-03-15' AND DATE '2024-03-21' AS new_visitor
FROM visitors JOIN located USING (ip)
"""
