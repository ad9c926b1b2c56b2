"""Readers and writers: warehouse tables, dated snapshots and published history."""
