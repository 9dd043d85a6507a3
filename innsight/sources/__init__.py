"""Readers and writers: Parquet tables, Avro/CSV/JSON files, JDBC, the message log
and the control table of load marks."""
