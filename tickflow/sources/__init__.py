"""Readers and writers: landed frames, topic records and stored tables."""
