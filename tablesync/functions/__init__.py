"""Column expressions and window arithmetic shared by all jobs."""
