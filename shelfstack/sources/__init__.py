"""Readers and writers at the edges: warehouse tables, landing feeds, bronze."""
