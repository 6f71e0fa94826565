"""Timeout analyses: impact, clustering over time and root causes."""
