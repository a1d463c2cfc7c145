"""Text corpus preprocessing for language-model training.

Operators take a DataFrame with a ``text`` column. Unless documented otherwise, each returns one row per input row
with its output columns added, and follows these rules:

- Null text is treated as empty, and long texts are never truncated.
- Other columns pass through unchanged, including nulls. A column with the same name as an output is overwritten.
- Duplicate rows are preserved and produce identical results, and empty input produces empty output.
- Offsets are zero-based code point indexes, and end offsets are exclusive.
"""
