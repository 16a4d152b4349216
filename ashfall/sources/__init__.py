"""Readers with declared schemas: input tables, raw payloads, CSV snapshots and JSON lists."""
