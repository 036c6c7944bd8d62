"""Targets: catalog tables, JDBC tables, Doris tables and day-split folders."""
