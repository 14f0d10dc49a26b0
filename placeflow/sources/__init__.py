"""Readers for the jobs' inputs: daily-partitioned tables and line files."""
