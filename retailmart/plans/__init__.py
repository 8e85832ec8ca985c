"""Queries and jobs over tables in a folder: each reads, chains operators and returns or writes a result."""
