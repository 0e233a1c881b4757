"""Reference SQL for the keyed CSV jobs, in DuckDB's dialect.

Views ``reading_lines`` and ``salary_lines`` hold the raw upload rows. Each
constant states what one job of :mod:`wordloom.jobs.keyed` returns.
"""


def _parsed(table: str) -> str:
    return rf"""
current_lines AS (
    SELECT DISTINCT c.path, c.line_offset, c.line
    FROM {table} c
    JOIN (SELECT path, max(loaded_at) AS latest FROM {table} GROUP BY path) v
      ON c.path = v.path AND c.loaded_at = v.latest
),
split AS (
    SELECT path, line_offset, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM current_lines
),
fields AS (
    SELECT path, line_offset, line, len(f) AS nf,
           regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS k,
           regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS raw_value
    FROM split
),
checked AS (
    SELECT *, CASE WHEN regexp_full_match(raw_value, '[+-]?[0-9]+') THEN TRY_CAST(raw_value AS BIGINT) END AS v
    FROM fields
),
valid AS (SELECT path, line_offset, k, v FROM checked WHERE nf = 2 AND v IS NOT NULL)
"""


READINGS = "WITH " + _parsed("reading_lines").strip() + "\n"
SALARIES = "WITH " + _parsed("salary_lines").strip() + "\n"

PARSE_READING_LINES = READINGS + "SELECT path, line_offset, k AS year, v AS temperature FROM valid"

PARSE_SALARY_LINES = SALARIES + "SELECT path, line_offset, k AS dept, v AS salary FROM valid"

_REJECTED = """SELECT path, line_offset, line,
       CASE WHEN nf <> 2 THEN 'field_count' ELSE 'bad_value' END AS reason
FROM checked WHERE nf <> 2 OR v IS NULL"""

READING_LINE_VALIDATION = READINGS + _REJECTED

SALARY_LINE_VALIDATION = SALARIES + _REJECTED

MAX_TEMPERATURE = READINGS + "SELECT k AS year, max(v) AS maximum FROM valid GROUP BY k"

MIN_TEMPERATURE = READINGS + "SELECT k AS year, min(v) AS minimum FROM valid GROUP BY k"

AVERAGE_TEMPERATURE = READINGS + "SELECT k AS year, CAST(sum(v) AS DOUBLE) / count(v) AS average FROM valid GROUP BY k"

_SUMMARY = """SELECT k AS {key}, CAST(sum(v) AS BIGINT) AS total, count(v) AS n, max(v) AS maximum, min(v) AS minimum,
       CAST(sum(v) AS DOUBLE) / count(v) AS average
FROM valid GROUP BY k"""

TEMPERATURE_SUMMARY_BY_YEAR = READINGS + _SUMMARY.format(key="year")

TEMPERATURE_RANGE_PER_STATION_YEAR = READINGS + (
    "SELECT path, k AS year, min(v) AS minimum, max(v) AS maximum, count(*) AS n FROM valid GROUP BY path, k"
)

AVERAGE_SALARY = SALARIES + "SELECT k AS dept, CAST(sum(v) AS DOUBLE) / count(v) AS average FROM valid GROUP BY k"

MAX_SALARY = SALARIES + "SELECT k AS dept, max(v) AS maximum FROM valid GROUP BY k"

TOTAL_SALARY = SALARIES + "SELECT k AS dept, CAST(sum(v) AS BIGINT) AS total FROM valid GROUP BY k"

SALARY_SUMMARY_BY_DEPT = SALARIES + _SUMMARY.format(key="dept")

_LEFT_OUT = """SELECT '{}' AS source, path, count(*) AS lines, count(*) FILTER (WHERE nf = 2 AND v IS NOT NULL) AS used,
       count(*) FILTER (WHERE nf <> 2) AS field_count, count(*) FILTER (WHERE nf = 2 AND v IS NULL) AS bad_value
FROM checked GROUP BY path"""

LEFT_OUT_LINE_REPORT = (
    "SELECT * FROM (" + READINGS + _LEFT_OUT.format("reading_lines") + ") UNION ALL "
    "SELECT * FROM (" + SALARIES + _LEFT_OUT.format("salary_lines") + ")"
)

STATION_TEMPERATURE_TREND = READINGS.rstrip() + """,
yearly AS (
    SELECT path, CAST(k AS INTEGER) AS year, median(v) AS t, count(*) AS n FROM valid
    WHERE regexp_full_match(k, '[0-9]{4}') GROUP BY 1, 2
),
slopes AS (
    SELECT a.path, median((b.t - a.t) / (b.year - a.year)) AS slope
    FROM yearly a JOIN yearly b ON a.path = b.path AND a.year < b.year GROUP BY a.path
)
SELECT path, CAST(sum(n) AS BIGINT) AS readings, min(year) AS first_year, max(year) AS last_year, 10 * any_value(slope) AS trend
FROM yearly LEFT JOIN slopes USING (path) GROUP BY path"""
