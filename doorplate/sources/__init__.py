"""Readers and writers: landed files, archives, CSV volumes, tables and published outputs."""
