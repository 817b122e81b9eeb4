"""Readers: stored tables, landed CSV lines, archive responses and JDBC."""
