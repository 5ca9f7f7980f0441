"""Readers: change logs, stored API listings, relational tables, SQL dumps and published traces."""
