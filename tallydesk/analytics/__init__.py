"""Analyses that go beyond the six KPI marts."""
