"""Readers and writers: source tables, day-partitioned tables, CSV archives."""
