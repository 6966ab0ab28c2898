"""Readers and writers: raw collector tables, CSV hand-offs, fetched documents."""
