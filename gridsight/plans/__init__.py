"""Jobs: one function per report or table, taking (spark, data folder)."""
