"""Readers and writers: the quote tables, the topic, the JSON lake and the raw table."""
