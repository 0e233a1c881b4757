"""Reference SQL for the streaming jobs, in DuckDB's dialect.

Once a stream has processed every file, its table equals these batch queries.
"""

from wordloom.jobs.logs_sql import LOG_LEVEL_COUNT

STREAMING_LOG_LEVEL_COUNT = LOG_LEVEL_COUNT

# Every file version counts, an exactly repeated row once.
STREAMING_WORD_COUNT = r"""
WITH versions AS (SELECT DISTINCT path, loaded_at, line_offset, line FROM corpus_lines)
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[a-zA-Z]+')) AS word FROM versions)
GROUP BY word"""

LOG_LEVEL_COUNT_HOURLY_STREAM = r"""
WITH app AS (SELECT DISTINCT ON (path, line_offset) * FROM app_log_lines),
on_time AS (
    SELECT logged_at, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM app
    WHERE logged_at IS NOT NULL AND received_at - logged_at <= INTERVAL 2 HOUR
),
leveled AS (
    SELECT date_trunc('hour', logged_at) AS window_start,
           regexp_extract(t, '(?s)^([^ \t\n\x0B\f\r]*)[ \t\n\x0B\f\r]+(.+)$', 1) AS level
    FROM on_time
)
SELECT window_start, level, count(*) AS n FROM leveled
WHERE level IN ('ERROR', 'WARN', 'INFO', 'DEBUG', 'FATAL')
GROUP BY 1, 2"""

IP_HITS_PER_HOUR_STREAM = r"""
WITH on_time AS (
    SELECT DISTINCT ON (path, line_offset) * FROM access_log_lines
    WHERE logged_at IS NOT NULL AND received_at - logged_at <= INTERVAL 2 HOUR
)
SELECT date_trunc('hour', logged_at) AS window_start, ip, count(*) AS n
FROM (SELECT logged_at, unnest(regexp_extract_all(line, '[0-9]{1,3}(?:\.[0-9]{1,3}){3}')) AS ip FROM on_time)
GROUP BY 1, 2"""
