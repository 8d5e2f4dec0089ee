"""Readers: landed log tables, line streams and message queues."""
