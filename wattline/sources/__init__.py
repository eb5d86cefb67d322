"""Readers and writers: source tables, exported CSV lines, stream messages,
stored analytics tables and text exports."""
