"""Batch jobs that read a source, apply operators and write to topics, tables or files."""
