"""Readers and writers: stored tables, score file folders, text reports,
partitioned-table rewriting, and the seeded score file generator."""
