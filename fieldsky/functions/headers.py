"""Normalize a sheet's header cells into column names."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

UNNAMED_PREFIX = "_col_"

# Spreadsheet exports write "nan" for empty header cells.
_EMPTY_HEADER_PATTERN = r"(?U)^\s*nan\s*\z"


def _normalize_nfkd(header_rows: Column) -> Column:
    """Apply Unicode NFKD normalization, for which Spark has no built-in. The UDF runs on headers, never data rows."""

    @F.pandas_udf("array<array<string>>")
    def nfkd(sheets: pd.Series) -> pd.Series:
        return sheets.map(
            lambda rows: [
                [unicodedata.normalize("NFKD", cell) for cell in row] for row in rows
            ]
        )

    # Marked non-deterministic so the optimizer does not duplicate the UDF call into a filter on the names.
    return nfkd.asNondeterministic()(header_rows)


def _to_identifier(normalized_header: Column, position: Column) -> Column:
    words = F.regexp_extract_all(
        F.regexp_replace(normalized_header, r"\P{ASCII}", ""), F.lit(r"\p{Alnum}+"), 0
    )
    return F.coalesce(
        F.nullif(F.array_join(words, "_"), F.lit("")),
        F.concat(F.lit(UNNAMED_PREFIX), position),
    )


def clean_names(header_rows: Column) -> Column:
    """Convert a sheet's header rows (``array<array<string>>``) to ASCII identifiers.

    Strips accents, joins words with underscores and preserves case: "Rad. Líq." becomes ``Rad_Liq``.
    Empty headers are named ``_col_<position>``.
    """
    cleaned_rows = F.transform(
        header_rows,
        lambda row: F.transform(
            row, lambda c: F.regexp_replace(c, _EMPTY_HEADER_PATTERN, "")
        ),
    )
    return F.transform(
        _normalize_nfkd(cleaned_rows), lambda row: F.transform(row, _to_identifier)
    )


def _find_duplicate_names(sorted_names: Column) -> Column:
    return F.array_distinct(
        F.filter(
            sorted_names, lambda name, index: name == F.get(sorted_names, index + 1)
        )
    )


def _append_position_suffixes(names: Column, repeated: Column) -> Column:
    def add_suffix_if_duplicate(name: Column, position: Column) -> Column:
        return F.concat_ws(
            "_", name, F.when(F.array_contains(repeated, name), position)
        )

    return F.transform(names, add_suffix_if_duplicate)


def disambiguate_duplicate_names(name_rows: Column) -> Column:
    """Append the column position to every occurrence of a name that is duplicated within its header row."""
    sorted_rows = F.transform(name_rows, lambda names: F.sort_array(names))
    return F.zip_with(
        name_rows,
        F.transform(sorted_rows, _find_duplicate_names),
        _append_position_suffixes,
    )


def is_named(column_name: Column) -> Column:
    """Check whether the column name comes from a header rather than a generated placeholder."""
    return ~column_name.startswith(UNNAMED_PREFIX)
