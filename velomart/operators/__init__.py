"""Reusable star-schema operators: keys, lookups, de-duplication, checks, graph and sequence steps."""
