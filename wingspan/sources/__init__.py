"""Readers and writers: input tables, raw CSV folders, JDBC, the means store, LIBSVM text."""
