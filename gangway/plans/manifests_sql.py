"""DuckDB reference queries for ``manifests``."""

from gangway.plans.common_sql import format_each
from gangway.schema import CSV_NAMES, MEASURES

_BOOLEAN_COLUMNS = ("cryo_sleep", "vip", "transported")
_REJECT_REASONS = ("bad_quote", "field_count", "no_id", "bad_value")

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_SPLIT_LINES_CTE = f"""
split AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) AS place,
         CASE WHEN regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN list_transform(
           regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1),
           lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
         END AS raw
  FROM manifest_lines WHERE line_text <> ''),
headers AS (SELECT file_name, raw AS header FROM split WHERE place = 1),
data AS (
  SELECT line_id, file_name, header,
         list_transform(raw, lambda f:
           CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN f END) AS fields
  FROM split JOIN headers USING (file_name) WHERE place > 1)"""

_EXTRACTED_COLUMNS = ", ".join(
    f"fields[list_position(header, '{csv_name}')] AS {column}"
    for column, csv_name in CSV_NAMES.items()
)
_TYPES = {
    **dict.fromkeys(MEASURES, "DOUBLE"),
    **dict.fromkeys(_BOOLEAN_COLUMNS, "BOOLEAN"),
}
_TYPED_COLUMNS = ", ".join(
    f"CASE WHEN reason IS NULL THEN TRY_CAST({column} AS {_TYPES.get(column, 'VARCHAR')}) END "
    f"AS {column}"
    for column in CSV_NAMES
)

VALIDATED_LINES = f"""
WITH {_SPLIT_LINES_CTE}
SELECT line_id, file_name, reason, {_TYPED_COLUMNS} FROM (
  SELECT *, CASE
    WHEN fields IS NULL OR header IS NULL THEN 'bad_quote'
    WHEN len(fields) <> len(header) THEN 'field_count'
    WHEN passenger_id IS NULL THEN 'no_id'
    WHEN {format_each(f"NOT regexp_full_match({{0}}, '{_DECIMAL_PATTERN}')", MEASURES, " OR ")}
      OR {format_each("lower({0}) NOT IN ('true', 'false')", _BOOLEAN_COLUMNS, " OR ")} THEN 'bad_value'
    END AS reason
  FROM (SELECT *, {_EXTRACTED_COLUMNS} FROM data))
"""

ACCEPTED_ROWS = (
    f"SELECT * EXCLUDE (reason) FROM ({VALIDATED_LINES}) WHERE reason IS NULL"
)

LOAD_REPORT = f"""
WITH {_SPLIT_LINES_CTE}
SELECT l.file_name, coalesce(bool_or(list_contains(header, 'Transported')), false) AS has_label,
       count(*) AS total_lines, count(*) - count(j.line_id) AS skipped,
       count(passenger_id) AS accepted,
       {format_each("count(*) FILTER (reason = '{0}') AS {0}", _REJECT_REASONS)},
       count(passenger_id) - count(DISTINCT passenger_id) AS repeated_ids
FROM manifest_lines l LEFT JOIN ({VALIDATED_LINES}) j USING (line_id)
LEFT JOIN headers h ON h.file_name = l.file_name
GROUP BY 1
"""

INFERRED_TYPES = f"""
WITH {_SPLIT_LINES_CTE},
named AS (
  SELECT file_name, unnest(header) AS column_name, generate_subscripts(header, 1) AS field_no
  FROM headers),
found AS (
  SELECT named.*, line_id, fields[field_no] AS field
  FROM named LEFT JOIN (SELECT * FROM data WHERE len(fields) = len(header)) USING (file_name))
SELECT file_name, CAST(field_no AS INT) AS field_no, column_name,
       CASE WHEN count(field) = 0 THEN 'double'
            WHEN count(field) = count(line_id)
             AND bool_and(regexp_full_match(field, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '{_DECIMAL_PATTERN}')) THEN 'double'
            WHEN bool_and(lower(field) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(field) AS present, count(line_id) - count(field) AS missing
FROM found GROUP BY 1, 2, 3
"""
