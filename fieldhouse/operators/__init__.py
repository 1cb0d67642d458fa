"""Reusable DataFrame operators; each takes column names so it serves any schema."""
