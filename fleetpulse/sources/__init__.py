"""Readers and writers: landed feed polls, the location history, the summary table,
published documents and SQL databases."""
