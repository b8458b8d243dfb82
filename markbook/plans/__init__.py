"""End-to-end work: the two report jobs with resume, the landed table, the
daily summary merge, and one function per query over a data folder (with the
SQL statements that state what each returns)."""
