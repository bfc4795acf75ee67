"""Readers and writers for local, HDFS, S3 and other Hadoop-compatible file systems."""
