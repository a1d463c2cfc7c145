"""DuckDB SQL equivalents of the queries in :mod:`fieldsky.queries.sheets`."""

import unicodedata

from fieldsky.queries.sheets import INGESTED_AT

# DuckDB has no NFKD normalization, so use a translation table for the Latin, punctuation and fullwidth blocks.
_NON_ASCII_CHARS = [
    chr(code)
    for block in (range(0xA0, 0x180), range(0x2000, 0x20A0), range(0xFF01, 0xFF5F))
    for code in block
]
_ASCII_DECOMPOSITIONS = {
    c: "".join(filter(str.isascii, unicodedata.normalize("NFKD", c)))
    for c in [*_NON_ASCII_CHARS, "　"]
}
_ASCII_FOLDING_MAP = {
    char: folded if folded.isalnum() else " "
    for char, folded in _ASCII_DECOMPOSITIONS.items()
    if len(folded) == 1
}

_SHEET_ROWS = r"""
SELECT file_id, station_id, source_year, (n - 2)::INT AS row_idx,
       string_split(regexp_replace(line, '\r\z', ''), ';') AS cells
FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS n
      FROM (SELECT *, string_split(regexp_replace(try(decode(content)), '\n\z', ''), chr(10)) AS lines
            FROM sheet_files))
WHERE n > 1"""
_IS_UNREADABLE = "coalesce(try(decode(content)), '') = ''"

SCAN_SHEETS = f"""
SELECT file_id, row_idx, station_id, source_year, cells, NULL AS error FROM ({_SHEET_ROWS})
UNION ALL SELECT file_id, -1, station_id, source_year, NULL, 'unreadable' FROM sheet_files WHERE {_IS_UNREADABLE}"""

WITH_SHEETS = rf"""
WITH sheet_rows AS MATERIALIZED ({_SHEET_ROWS}),
designs(from_year, to_year, suffix, layout, header_row, first_row, last_row) AS (VALUES
    (0, 1999, '', 'era1a', 11, 14, NULL), (2000, 2002, '', 'era1b', 11, 14, NULL),
    (2003, 2015, '', 'era2', 14, 17, NULL),
    (2016, 2016, '_s1', 'era2', 14, 17, 6094), (2016, 2016, '_s2', 'era3', 6099, 6102, NULL),
    (2017, 2023, '', 'era3', 6, 9, NULL), (2024, 9999, '', 'era3', 2, 5, NULL)),
sections AS MATERIALIZED (
    SELECT * EXCLUDE (content), 'raw_' || source_year || suffix AS table_name, {_IS_UNREADABLE} AS unreadable,
           dense_rank() OVER (PARTITION BY station_id, source_year ORDER BY fetched_at DESC, file_id DESC) = 1 AS newest
    FROM sheet_files JOIN designs ON source_year BETWEEN from_year AND to_year),
section_rows AS MATERIALIZED (
    SELECT s.file_id, table_name, row_idx - first_row AS row_no, cells
    FROM sections s JOIN sheet_rows r ON r.file_id = s.file_id
    WHERE row_idx BETWEEN first_row AND coalesce(last_row, row_idx)),
header_cells AS (
    SELECT s.file_id, table_name, (generate_subscripts(cells, 1) - 1)::INT AS pos, unnest(cells) AS raw_header
    FROM sections s JOIN sheet_rows r ON r.file_id = s.file_id AND row_idx = header_row),
cleaned AS (
    SELECT *, translate(raw_header, '{"".join(_ASCII_FOLDING_MAP)}', '{"".join(_ASCII_FOLDING_MAP.values())}') AS folded,
           trim(regexp_replace(regexp_replace(folded, '[^\x00-\x7f]', '', 'g'), '[\W_]+', '_', 'g'), '_') AS word,
           if(word = '' OR regexp_full_match(raw_header, '[\s\pZ]*nan[\s\pZ]*'), '_col_' || pos, word) AS clean_name
    FROM header_cells),
headers AS MATERIALIZED (
    SELECT file_id, table_name, pos, raw_header, clean_name,
           clean_name || if(count(*) OVER (PARTITION BY file_id, table_name, clean_name) > 1, '_' || pos, '')
               AS column_name
    FROM cleaned),
named AS (
    SELECT file_id, table_name, list(column_name ORDER BY pos) AS names, count(DISTINCT column_name) = count(*) AS fit
    FROM headers GROUP BY 1, 2),
outcomes AS MATERIALIZED (
    SELECT s.*, coalesce(names, []) AS column_names,
           CASE WHEN unreadable THEN 'unreadable' WHEN bool_and(fit IS TRUE) OVER (PARTITION BY file_id) THEN 'loaded'
                ELSE 'failed' END AS status,
           if(status = 'loaded', coalesce(n, 0), NULL) AS row_count
    FROM sections s LEFT JOIN named USING (file_id, table_name)
    LEFT JOIN (SELECT file_id, table_name, count(*) AS n FROM section_rows GROUP BY 1, 2) USING (file_id, table_name)),
loaded AS (FROM outcomes WHERE newest AND status = 'loaded'),
loaded_rows AS MATERIALIZED (
    SELECT station_id, table_name, layout, row_no::BIGINT AS row_no, column_names,
           list_transform(column_names, lambda name, i: nullif(nullif(cells[i], ''), 'nan')) AS cell_values,
           source_year::VARCHAR AS source_year, source_url, '{INGESTED_AT}' AS ingested_at
    FROM loaded JOIN section_rows USING (file_id, table_name))
"""

SPLIT_SECTIONS = (
    WITH_SHEETS
    + "SELECT file_id, table_name, layout, column_names, status, row_count FROM outcomes"
)
SLICE_SECTIONS = WITH_SHEETS + "FROM section_rows"
SHEET_HEADERS = WITH_SHEETS + "FROM headers"
NORMALIZE_HEADERS = (
    WITH_SHEETS
    + "SELECT raw_header, clean_name, count(*) AS n_cells FROM headers GROUP BY 1, 2"
)
DEDUPE_HEADERS = WITH_SHEETS + "FROM headers WHERE column_name <> clean_name"
TO_BRONZE = WITH_SHEETS + "SELECT * EXCLUDE (layout) FROM loaded_rows"
ADD_LINEAGE = (
    WITH_SHEETS
    + "SELECT * EXCLUDE (layout, column_names, cell_values) FROM loaded_rows"
)

SCHEMA_DRIFT = rf"""{WITH_SHEETS},
steps AS (SELECT *, lag(table_name) OVER by_name AS previous_table, lag(column_names) OVER by_name AS previous_names
          FROM loaded WINDOW by_name AS (PARTITION BY station_id ORDER BY table_name))
SELECT station_id, table_name, column_name, previous_table,
       if(list_contains(column_names, column_name), 'added', 'removed') AS change_kind
FROM (SELECT *, unnest(column_names || previous_names) AS column_name FROM steps WHERE previous_table IS NOT NULL)
WHERE list_contains(column_names, column_name) <> list_contains(previous_names, column_name)
  AND NOT regexp_full_match(column_name, '_col_\d+')"""
