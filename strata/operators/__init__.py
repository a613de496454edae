"""Relational building blocks: upsert with change rows, incremental aggregates,
latest-row selection, validity intervals and ranking."""
