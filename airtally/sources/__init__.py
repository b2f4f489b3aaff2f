"""Readers and writers: landed tables, response bodies, dumps, databases and the store."""
