"""Readers and writers: contact sheets, CSV logs, JSON state files and the table store."""
