"""Named reports and jobs over a folder of stored tables; each takes (spark, path)."""
