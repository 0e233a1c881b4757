"""Reference SQL for the maintained tables, in DuckDB's dialect.

After a refresh has applied every upload, the snapshot holds the current
corpus and the incremental count equals the word count over it.
"""

from wordloom.jobs.corpus_sql import WORD_COUNT

CORPUS_SNAPSHOT_REFRESH = """
SELECT DISTINCT c.path, c.line_offset, c.line, c.loaded_at, c.load_id
FROM corpus_lines c
JOIN (SELECT path, max(loaded_at) AS latest FROM corpus_lines GROUP BY path) v
  ON c.path = v.path AND c.loaded_at = v.latest"""

INCREMENTAL_WORD_COUNT = WORD_COUNT
