"""Readers and writers: raw GPS lines, stream messages, tables and text forms."""
