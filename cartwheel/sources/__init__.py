"""Readers and writers: delimited text, catalog tables, Avro, JDBC and SequenceFile."""
