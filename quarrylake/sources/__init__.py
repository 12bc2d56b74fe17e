"""Readers and writers: staging tables, CSV and relational snapshots, weather responses."""
