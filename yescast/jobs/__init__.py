"""Scheduled jobs for building feature tables, training and scoring."""
