"""Whole-job plans: analysis requests, their cohorts and the session report."""
