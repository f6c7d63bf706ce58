"""Readers for landed tables, topics, feeds and relational sources."""
