"""Batch jobs that turn stored fight-site pages into the published fight table."""
