"""Readers and writers for input tables, daily shards, the JSON feed, warehouse tables and CSV extracts."""
