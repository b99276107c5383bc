"""Readers and writers: input tables, change feeds, warehouse tables, keyed tables, files and databases."""
