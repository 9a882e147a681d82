"""Readers and writers: stored datasets, insert scripts, dumps and backups."""
