"""Relational building blocks: cleaning, extraction, reshaping, ordered analysis per key,
merges, clustering and forecasting. Each takes and returns DataFrames."""
