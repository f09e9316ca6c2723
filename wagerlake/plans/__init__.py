"""Scheduled jobs that compose operators, write the results and are safe to rerun."""
