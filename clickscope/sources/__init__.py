"""Readers for the clickstream tables, the ad-click log and saved tasks."""
