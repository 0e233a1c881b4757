"""Reference SQL for the log jobs, in DuckDB's dialect.

Views ``app_log_lines`` and ``access_log_lines`` hold the raw rows. Each
constant states what one job of :mod:`wordloom.jobs.logs` returns.
"""

APP_LINES = r"""
WITH app AS (
    SELECT DISTINCT ON (path, line_offset) path, line_offset, line, service, logged_at, received_at
    FROM app_log_lines
),
trimmed AS (
    SELECT *, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM app
),
leveled AS (
    SELECT *, regexp_extract(t, '(?s)^([^ \t\n\x0B\f\r]*)[ \t\n\x0B\f\r]+(.+)$', 1) AS level
    FROM trimmed
    WHERE regexp_extract(t, '(?s)^([^ \t\n\x0B\f\r]*)[ \t\n\x0B\f\r]+(.+)$', 1)
          IN ('ERROR', 'WARN', 'INFO', 'DEBUG', 'FATAL')
)
"""

ACCESS_LINES = r"""
WITH access AS (
    SELECT DISTINCT ON (path, line_offset) path, line_offset, line, logged_at FROM access_log_lines
),
ips AS (
    SELECT logged_at, unnest(regexp_extract_all(line, '[0-9]{1,3}(?:\.[0-9]{1,3}){3}')) AS ip FROM access
)
"""

LOG_LEVEL_COUNT = APP_LINES + "SELECT level, count(*) AS n FROM leveled GROUP BY level"

LOG_LEVEL_COUNT_PER_SERVICE = APP_LINES + "SELECT service, level, count(*) AS n FROM leveled GROUP BY service, level"

ERROR_SHARE_BY_SERVICE_DAY = APP_LINES + """
SELECT service, CAST(logged_at AS DATE) AS day, count(*) AS leveled,
       count(*) FILTER (WHERE level IN ('ERROR', 'FATAL')) AS errors,
       count(*) FILTER (WHERE level IN ('ERROR', 'FATAL')) / count(*) AS share
FROM leveled WHERE logged_at IS NOT NULL GROUP BY 1, 2"""

EMAIL_DOMAIN_COUNT_IN_LOGS = APP_LINES + r"""
SELECT service, lower(regexp_replace(rest, '[^a-zA-Z.]', '', 'g')) AS domain, count(*) AS n
FROM (SELECT service, unnest(regexp_extract_all(line, '@([^ \t\n\x0B\f\r]+)', 1)) AS rest FROM app)
GROUP BY 1, 2"""

LOG_ARRIVAL_AUDIT = r"""
WITH per_day AS (
    SELECT CAST(received_at AS DATE) AS day, count(*) AS rows FROM app_log_lines GROUP BY 1
),
firsts AS (
    SELECT DISTINCT ON (path, line_offset) path, line_offset, received_at, logged_at
    FROM app_log_lines ORDER BY path, line_offset, received_at
),
first_per_day AS (
    SELECT CAST(received_at AS DATE) AS day, count(*) AS firsts,
           count(*) FILTER (WHERE logged_at IS NULL OR received_at - logged_at > INTERVAL 2 HOUR) AS late
    FROM firsts GROUP BY 1
)
SELECT p.day, p.rows, p.rows - coalesce(f.firsts, 0) AS redelivered, coalesce(f.late, 0) AS late
FROM per_day p LEFT JOIN first_per_day f ON p.day = f.day"""

IP_ADDRESS_COUNT = ACCESS_LINES + "SELECT ip, count(*) AS n FROM ips GROUP BY ip"

TOP_CLIENT_IPS_PER_DAY = ACCESS_LINES + """
SELECT day, ip, n, CAST(rank AS INTEGER) AS rank FROM (
    SELECT day, ip, n, row_number() OVER (PARTITION BY day ORDER BY n DESC, ip) AS rank
    FROM (SELECT CAST(logged_at AS DATE) AS day, ip, count(*) AS n FROM ips WHERE logged_at IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 10"""

ERROR_PATTERN_DIGEST = r"""
WITH app AS (SELECT DISTINCT ON (path, line_offset) * FROM app_log_lines),
parts AS (
    SELECT *, regexp_extract(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                             '(?s)^([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]+(.+)$', ['level', 'message']) AS p
    FROM app
),
errors AS (
    SELECT service, p.level AS level, host, logged_at,
           array_to_string(list_transform(regexp_extract_all(p.message, '[^ \t\n\x0B\f\r]+'),
                                          lambda t: CASE WHEN regexp_matches(t, '[0-9@=]') THEN '*' ELSE t END), ' ') AS pattern
    FROM parts WHERE p.level IN ('ERROR', 'FATAL')
)
SELECT service, level, pattern, count(*) AS n, count(DISTINCT host) AS hosts,
       min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM errors GROUP BY service, level, pattern"""

LOG_EVENT_ASSEMBLY = APP_LINES + r""",
marked AS (
    SELECT a.*, l.level, l.level IS NULL AND (a.line LIKE chr(9) || '%' OR a.line LIKE 'Caused by:%') AS follows
    FROM app a LEFT JOIN leveled l USING (path, line_offset)
),
numbered AS (
    SELECT *, greatest(1, sum(CASE WHEN follows THEN 0 ELSE 1 END) OVER w
                          + CASE WHEN first_value(follows) OVER w THEN 1 ELSE 0 END) AS event
    FROM marked WINDOW w AS (PARTITION BY path ORDER BY line_offset)
)
SELECT path, min(line_offset) AS line_offset, first(service ORDER BY line_offset) AS service,
       first(level ORDER BY line_offset) AS level, first(logged_at ORDER BY line_offset) AS logged_at,
       count(*) AS lines, string_agg(line, chr(10) ORDER BY line_offset) AS text
FROM numbered GROUP BY path, event"""

WEB_SESSIONS = r"""
WITH requests AS (
    SELECT regexp_extract(line, '[0-9]{1,3}(?:\.[0-9]{1,3}){3}') AS ip, logged_at
    FROM (SELECT DISTINCT ON (path, line_offset) * FROM access_log_lines) WHERE logged_at IS NOT NULL
),
begun AS (
    SELECT *, CASE WHEN logged_at - lag(logged_at) OVER (PARTITION BY ip ORDER BY logged_at) <= INTERVAL 30 MINUTE
                   THEN 0 ELSE 1 END AS begins
    FROM requests WHERE ip <> ''
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY ip ORDER BY logged_at ROWS UNBOUNDED PRECEDING) AS s FROM begun)
SELECT ip, min(logged_at) AS session_start, max(logged_at) AS session_end, count(*) AS requests
FROM numbered GROUP BY ip, s"""

WEB_TRAFFIC_REPORT = r"""
WITH tokens AS (
    SELECT logged_at, server, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS t
    FROM (SELECT DISTINCT ON (path, line_offset) * FROM access_log_lines)
),
parsed AS (
    SELECT *, len(t) >= 3 AND regexp_full_match(t[-2], '[a-zA-Z]+') AND t[-1] LIKE '/%' AS short,
           len(t) >= 5 AND regexp_full_match(t[-4], '[a-zA-Z]+') AND t[-3] LIKE '/%' AND regexp_full_match(t[-2], '[0-9]{3}')
               AND regexp_full_match(t[-1], '[0-9]+') AND TRY_CAST(t[-1] AS BIGINT) IS NOT NULL AS long
    FROM tokens
)
SELECT CAST(logged_at AS DATE) AS day, server, count(*) FILTER (WHERE short OR long) AS requests,
       count(*) FILTER (WHERE long AND t[-2] LIKE '4%') AS client_errors,
       count(*) FILTER (WHERE long AND t[-2] LIKE '5%') AS server_errors,
       CAST(coalesce(sum(CAST(CASE WHEN long THEN t[-1] END AS HUGEINT)), 0) AS DECIMAL(38,0)) AS bytes,
       count(*) FILTER (WHERE NOT coalesce(short OR long, false)) AS rejected
FROM parsed GROUP BY 1, 2"""

REQUESTS_BEFORE_ERRORS = APP_LINES + r""",
errors AS (
    SELECT path, line_offset, unnest(list_distinct(regexp_extract_all(line, '[0-9]{1,3}(?:\.[0-9]{1,3}){3}'))) AS ip, service, logged_at
    FROM leveled WHERE level IN ('ERROR', 'FATAL') AND logged_at IS NOT NULL
),
requests AS (
    SELECT DISTINCT path, line_offset, logged_at, unnest(regexp_extract_all(line, '[0-9]{1,3}(?:\.[0-9]{1,3}){3}')) AS ip
    FROM access_log_lines WHERE logged_at IS NOT NULL
)
SELECT e.path, e.line_offset, e.ip, e.service, e.logged_at, count(r.ip) AS requests, max(r.logged_at) AS last_request
FROM errors e LEFT JOIN requests r
  ON r.ip = e.ip AND r.logged_at BETWEEN e.logged_at - INTERVAL 24 HOUR AND e.logged_at
GROUP BY ALL"""
