"""Readers and writers for CSV files, ZIP archives, Parquet tables, Kafka topics and Elasticsearch indices."""
