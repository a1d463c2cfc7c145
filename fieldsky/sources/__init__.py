"""Readers and writers for input tables, sheet files, the crop seed and the lakehouse layers."""
