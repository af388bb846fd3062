"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can
state exactly, over the input tables registered as views under their names.

Used by the tests as an independent statement of what a query returns. The
matching queries have none: their rule checks and regex semantics are Java's,
which another SQL engine's regex functions do not reproduce.
"""

# Stored hit lists parsed back: one trailing CR removed, split at ',', every
# piece a decimal integer, '' the empty list; null and '(null)' are invalid.
_PARSED_RUN_OUTPUTS = """
WITH r AS (SELECT DISTINCT run_id, dataset, line_id, ids_text FROM run_outputs),
t AS (
  SELECT run_id, dataset, line_id,
         CASE WHEN suffix(ids_text, chr(13)) THEN left(ids_text, length(ids_text) - 1)
              ELSE ids_text END AS t
  FROM r),
p AS (
  SELECT run_id, dataset, line_id, t,
         CASE WHEN t IS NULL OR t = '(null)' THEN NULL
              WHEN t = '' THEN []::INT[]
              WHEN list_bool_and(list_transform(string_split(t, ','),
                                 lambda x: regexp_full_match(x, '-?[0-9]{1,9}')))
              THEN list_transform(string_split(t, ','), lambda x: x::INT)
              ELSE NULL END AS ids
  FROM t)
"""

PARSED_ID_LISTS_IN_WRITTEN_ORDER = _PARSED_RUN_OUTPUTS + """
SELECT run_id, dataset, line_id, ids, ids IS NOT NULL AS valid FROM p
"""

ID_LISTS_SORTED_WITH_REPEATS = _PARSED_RUN_OUTPUTS + """
SELECT run_id, line_id, list_sort(ids) AS ids FROM p
"""

DISTINCT_SORTED_ID_LISTS = _PARSED_RUN_OUTPUTS + """
SELECT run_id, line_id, list_sort(list_distinct(ids)) AS ids FROM p
"""

LINES_WHOSE_WRITTEN_TEXT_DIFFERS = """
WITH r AS (SELECT DISTINCT run_id, line_id, ids_text FROM run_outputs),
a AS (SELECT line_id, ids_text FROM r WHERE run_id = 'cpu_t4_r1'),
b AS (SELECT line_id, ids_text FROM r WHERE run_id = 'gpu_r1')
SELECT coalesce(a.line_id, b.line_id) AS line_id, a.ids_text AS a_ids, b.ids_text AS b_ids,
       CASE WHEN b.line_id IS NULL THEN 'only_a'
            WHEN a.line_id IS NULL THEN 'only_b'
            ELSE 'changed' END AS kind
FROM a FULL OUTER JOIN b ON a.line_id = b.line_id
WHERE a.line_id IS NULL OR b.line_id IS NULL OR a.ids_text IS DISTINCT FROM b.ids_text
"""

ID_SETS_DIFFERING_AFTER_NORMALISATION = _PARSED_RUN_OUTPUTS + """
, a AS (SELECT line_id, list_sort(list_distinct(list_transform(ids, lambda x: x - 0))) AS s
        FROM p WHERE run_id = 'cpu_t4_r1'),
b AS (SELECT line_id, list_sort(list_distinct(list_transform(ids, lambda x: x - 1))) AS s
        FROM p WHERE run_id = 'solo_dense_r1'),
j AS (
  SELECT coalesce(a.line_id, b.line_id) AS line_id, a.line_id IS NOT NULL AS in_a,
         b.line_id IS NOT NULL AS in_b, a.s AS sa, b.s AS sb
  FROM a FULL OUTER JOIN b ON a.line_id = b.line_id),
k AS (
  SELECT line_id, in_a, in_b, sa, sb,
         CASE WHEN sa IS NULL THEN NULL
              ELSE list_filter(sa, lambda x: NOT list_contains(coalesce(sb, []::INT[]), x)) END AS only_a,
         CASE WHEN sb IS NULL THEN NULL
              ELSE list_filter(sb, lambda x: NOT list_contains(coalesce(sa, []::INT[]), x)) END AS only_b
  FROM j),
s AS (
  SELECT line_id, only_a, only_b,
         CASE WHEN NOT in_a THEN 'missing_a'
              WHEN NOT in_b THEN 'missing_b'
              WHEN sa IS NULL OR sb IS NULL THEN 'invalid'
              WHEN len(only_a) + len(only_b) > 0 THEN 'differs' END AS status
  FROM k)
SELECT line_id, only_a, only_b, status FROM s WHERE status IS NOT NULL
"""

METRICS_FORMATTED_FOR_CSV = """
WITH m AS (SELECT DISTINCT * FROM run_metrics)
SELECT run_id,
       printf('%.2f', throughput_input_per_sec) AS throughput_input_per_sec,
       printf('%.2f', throughput_mbytes_per_sec) AS throughput_mbytes_per_sec,
       printf('%.2f', throughput_match_per_sec) AS throughput_match_per_sec,
       CASE WHEN latency_ms = 'inf'::DOUBLE THEN 'inf' ELSE printf('%.4f', latency_ms) END AS latency_ms
FROM m
"""

MEAN_THROUGHPUT_AND_SPEEDUP_PER_THREAD_COUNT = """
WITH m AS (SELECT DISTINCT * FROM run_metrics),
f AS (SELECT * FROM m WHERE throughput_input_per_sec <> 0 AND latency_ms <> 'inf'::DOUBLE),
g AS (
  SELECT matcher_name, dataset, threads, count(*) AS n_runs,
         avg(throughput_input_per_sec) AS mean_lines_per_sec
  FROM f GROUP BY matcher_name, dataset, threads)
SELECT g.matcher_name, g.dataset, g.threads, g.n_runs, g.mean_lines_per_sec,
       g.mean_lines_per_sec / one.mean_lines_per_sec AS speedup
FROM g LEFT JOIN g AS one
  ON one.matcher_name IS NOT DISTINCT FROM g.matcher_name AND one.dataset = g.dataset
 AND one.threads = 1
"""

RULES_BY_FILE_POSITION = """
SELECT rule_set, rule_pos AS rule_id, split_part(pattern, chr(13), 1) AS pattern
FROM rule_lines WHERE rule_set = 'watch_64'
"""

NON_EMPTY_RULES_NUMBERED_DENSELY = """
WITH r AS (SELECT rule_set, rule_pos, split_part(pattern, chr(13), 1) AS pattern
           FROM rule_lines WHERE rule_set = 'watch_64')
SELECT rule_set, (row_number() OVER (ORDER BY rule_pos) - 1)::INT AS rule_id,
       rule_pos AS source_pos, pattern
FROM r WHERE length(pattern) > 0
"""

RULES_ACCEPTED_OR_REJECTED_BY_LENGTH = """
WITH r AS (SELECT rule_set, rule_pos, split_part(pattern, chr(13), 1) AS pattern
           FROM rule_lines WHERE rule_set = 'watch_64'),
c AS (SELECT rule_set, rule_pos AS rule_id,
             CASE WHEN length(pattern) = 0 THEN 'empty'
                  WHEN strlen(pattern) > 1000 THEN 'too_long' END AS reason
      FROM r)
SELECT rule_set, rule_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason
FROM c
"""

RULE_BATCHES_OF_FIFTY = """
SELECT rule_set, rule_pos AS rule_id, (rule_pos // 50)::INT AS batch
FROM rule_lines WHERE rule_set = 'watch_64'
"""

EVEN_CONTIGUOUS_CHUNKS_OF_EIGHT = """
WITH l AS (SELECT DISTINCT dataset, line_id FROM text_lines),
p AS (SELECT dataset, line_id,
             row_number() OVER (PARTITION BY dataset ORDER BY line_id) - 1 AS pos,
             count(*) OVER (PARTITION BY dataset) AS n
      FROM l),
q AS (SELECT *, n // 8 AS q, n % 8 AS r FROM p)
SELECT dataset, line_id,
       (CASE WHEN pos < r * (q + 1) THEN pos // (q + 1)
             ELSE r + (pos - r * (q + 1)) // greatest(q, 1) END)::INT AS chunk
FROM q
"""

LINES_CUT_AT_FIRST_CR = """
WITH l AS (SELECT DISTINCT line_id, line FROM text_lines)
SELECT line_id, split_part(line, chr(13), 1) AS line,
       strlen(split_part(line, chr(13), 1))::INT AS n_bytes
FROM l
"""

DOCUMENT_TEXT_SPLIT_INTO_LINES = """
WITH d AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts, text FROM documents
           WHERE text IS NOT NULL),
k AS (SELECT doc_id, source, parts,
             CASE WHEN text = '' OR suffix(text, chr(10)) THEN len(parts) - 1 ELSE len(parts) END AS n
      FROM d)
SELECT source AS dataset, doc_id, (i - 1)::INT AS line_no, parts[i] AS line
FROM k, range(1, n + 1) AS t(i)
"""

LINE_LENGTHS_IN_CHARS_AND_BYTES = """
WITH l AS (SELECT DISTINCT line_id, line, n_bytes FROM text_lines)
SELECT line_id, length(line)::INT AS n_chars, strlen(line)::INT AS n_bytes,
       CASE WHEN line IS NULL THEN NULL ELSE coalesce(strlen(line) = n_bytes, false) END AS recorded_ok
FROM l
"""

RUN_CAPS_PER_DATASET_AND_RULE_SET = """
WITH d AS (SELECT dataset, count(DISTINCT line_id) AS n_lines FROM text_lines GROUP BY dataset),
r AS (SELECT rule_set, count(*) FILTER (WHERE length(split_part(pattern, chr(13), 1)) > 0) AS n_rules
      FROM rule_lines GROUP BY rule_set)
SELECT dataset, rule_set, n_lines, n_rules,
       CASE WHEN n_lines = 0 THEN 'no_lines' WHEN n_rules = 0 THEN 'no_rules'
            WHEN n_lines > 131072 THEN 'too_many_lines' WHEN n_rules > 4096 THEN 'too_many_rules'
            ELSE 'ok' END AS status
FROM d CROSS JOIN r
"""

FILE_BASE_NAME_WITHOUT_EXTENSION = """
SELECT file_id, regexp_replace(string_split(path, '/')[-1], '\\.[^.]*$', '') AS label FROM text_files
"""

# Line counts of raw files from their bytes (as hex pairs): LF count, plus one
# when the file is not empty and does not end in LF.
_FILE_LINE_COUNTS = """
WITH f AS (SELECT file_id, dataset, path, n_bytes, regexp_extract_all(hex(content), '..') AS b
           FROM text_files),
c AS (SELECT file_id, dataset, path, n_bytes, b,
             len(list_filter(b, lambda x: x = '0A')) AS n_lf,
             n_bytes > 0 AND b[-1] = '0A' AS ends_lf
      FROM f),
n AS (SELECT *, CASE WHEN n_bytes = 0 THEN 0 WHEN ends_lf THEN n_lf ELSE n_lf + 1 END AS n_lines FROM c)
"""

DENSE_LINE_IDS_IN_PATH_ORDER = _FILE_LINE_COUNTS + """
, o AS (SELECT *, coalesce(sum(n_lines) OVER (PARTITION BY dataset ORDER BY path, file_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first_id
        FROM n)
SELECT dataset, (first_id + i)::BIGINT AS line_id, file_id, i::BIGINT AS line_no
FROM o, range(0, n_lines) AS t(i)
"""

DATASET_FILE_AND_LINE_BYTES = _FILE_LINE_COUNTS + """
, cr AS (SELECT *,
                len(list_filter(range(1, len(b)), lambda i: b[i] = '0D' AND b[i + 1] = '0A'))
                + CASE WHEN n_bytes > 0 AND NOT ends_lf AND b[-1] = '0D' THEN 1 ELSE 0 END AS n_crlf
         FROM n)
SELECT dataset, count(*) AS n_files, sum(n_bytes) AS file_bytes,
       sum(n_bytes - n_lf - n_crlf) AS line_bytes, sum(n_lines) AS n_lines
FROM cr GROUP BY dataset
"""
