"""Composed jobs: the daily month-to-date run and the jobs built around it."""
