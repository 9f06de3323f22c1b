"""Logical plans of the warehouse: star builders, checks, reports and pipelines."""
