"""PySpark jobs that turn crawled fight-statistics pages into clean, typed tables."""
