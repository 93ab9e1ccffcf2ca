"""Avro support for the decode and publish jobs on Spark builds without ``from_avro``."""
