"""Reusable DataFrame operators: survivor selection, fused quality checks, profiles, drift and graph walks."""
