"""Skew-resistant query plans that spread hot shards, hot accounts and long histories across tasks."""
