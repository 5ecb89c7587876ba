"""Readers and writers: lake tables, topics, raw responses and watch lists."""
