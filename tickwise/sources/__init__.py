"""Readers and writers: stored tables, bus records, frames, CSV uploads, JDBC, Kafka."""
