"""Readers and writers. Every source has a declared schema, and paths may be on any Hadoop file system."""
