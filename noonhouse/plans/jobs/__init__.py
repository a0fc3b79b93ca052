"""Refresh job metadata: definition registration, schedules and run auditing."""
