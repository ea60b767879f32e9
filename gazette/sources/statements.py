"""The supply readers restated as DuckDB SQL over ``supply_files`` and ``supply_manifest``.

Used by the tests as a second statement of what each reader returns.
"""

from __future__ import annotations

from gazette.schemas import RECORD_TYPES

_TYPES_VALUES = ", ".join(f"({code}, '{code:02d}', '{table}')" for code, table in RECORD_TYPES.items())

_LINES = """
WITH texts AS (
  SELECT file_path, decode(content) AS t FROM supply_files WHERE suffix(file_path, '.csv')
),
arrays AS (
  SELECT file_path,
         CASE WHEN t = '' THEN CAST([] AS VARCHAR[])
              WHEN suffix(t, chr(10)) THEN string_split(t, chr(10))[1:len(string_split(t, chr(10))) - 1]
              ELSE string_split(t, chr(10)) END AS arr
  FROM texts
),
lines AS (
  SELECT file_path, CAST(i AS BIGINT) AS line_number,
         regexp_replace(arr[i], '^' || chr(65279), '') AS line
  FROM (SELECT file_path, arr, unnest(range(1, len(arr) + 1)) AS i FROM arrays) n
),
types(record_type, prefix, table_name) AS (VALUES """ + _TYPES_VALUES + """)
"""

RAW_LINES_SQL = _LINES + "SELECT file_path, line_number, line FROM lines"

ROUTE_RECORDS_SQL = _LINES + """
SELECT l.file_path, l.line_number, t.record_type, t.table_name, l.line
FROM lines l JOIN types t ON t.prefix = substr(l.line, 1, 2)
"""

RECORD_COUNTS_SQL = _LINES + """
SELECT t.record_type, t.table_name, CAST(count(l.line) AS BIGINT) AS lines
FROM types t LEFT JOIN lines l ON t.prefix = substr(l.line, 1, 2)
GROUP BY t.record_type, t.table_name
"""

DROPPED_LINES_SQL = _LINES + """
SELECT substr(line, 1, 2) AS prefix, CAST(count(*) AS BIGINT) AS lines
FROM lines WHERE substr(line, 1, 2) NOT IN (SELECT prefix FROM types)
GROUP BY substr(line, 1, 2)
"""

SUPPLY_CHECKSUM_AUDIT_SQL = """
WITH landed AS (
  SELECT regexp_extract(file_path, '[^/]*$') AS file_name, file_path,
         lower(md5(content)) AS actual_md5
  FROM supply_files
),
listed AS (SELECT file_name, lower(md5) AS expected_md5 FROM supply_manifest)
SELECT coalesce(l.file_name, m.file_name) AS file_name, l.file_path, m.expected_md5,
       l.actual_md5,
       CASE WHEN l.file_path IS NULL THEN 'MISSING'
            WHEN m.file_name IS NULL THEN 'UNLISTED'
            WHEN m.expected_md5 IS NULL THEN 'ACCEPTED'
            WHEN l.actual_md5 = m.expected_md5 THEN 'OK'
            ELSE 'MISMATCH' END AS status
FROM landed l FULL JOIN listed m ON m.file_name = l.file_name
"""

SUPPLY_ARCHIVE_SCAN_SQL = """
WITH texts AS (
  SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) || '.zip' AS archive,
         regexp_extract(file_path, '[^/]*$') AS member, decode(content) AS t
  FROM supply_files WHERE suffix(regexp_extract(file_path, '[^/]*$'), '.csv')
),
arrays AS (
  SELECT archive, member,
         CASE WHEN t = '' THEN CAST([] AS VARCHAR[])
              WHEN suffix(t, chr(10)) THEN string_split(t, chr(10))[1:len(string_split(t, chr(10))) - 1]
              ELSE string_split(t, chr(10)) END AS arr
  FROM texts
)
SELECT archive, member, CAST(i AS BIGINT) AS line_number, arr[i] AS line
FROM (SELECT archive, member, arr, unnest(range(1, len(arr) + 1)) AS i FROM arrays) n
"""

# A split that succeeds writes one row per known-type line.
SUPPLY_SPLIT_SQL = _LINES + """
SELECT t.record_type, t.table_name, CAST(count(l.line) AS BIGINT) AS lines,
       CAST(count(l.line) AS BIGINT) AS rows_written
FROM types t LEFT JOIN lines l ON t.prefix = substr(l.line, 1, 2)
GROUP BY t.record_type, t.table_name
"""

SPLIT_RECONCILIATION_SQL = _LINES + """
SELECT CAST(count(*) FILTER (WHERE substr(line, 1, 2) IN (SELECT prefix FROM types)) AS BIGINT)
         AS known_lines,
       CAST(count(*) FILTER (WHERE substr(line, 1, 2) IN (SELECT prefix FROM types)) AS BIGINT)
         AS rows_written,
       CAST(count(*) FILTER (WHERE substr(line, 1, 2) NOT IN (SELECT prefix FROM types)) AS BIGINT)
         AS dropped_lines,
       true AS passed
FROM lines
"""
