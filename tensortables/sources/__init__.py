"""Readers and writers: image folders, CSV sheets, tensor tables and PNG files."""
