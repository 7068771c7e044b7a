"""Readers and sinks: schema definitions, document formats, stored tables and the Spark catalog."""
