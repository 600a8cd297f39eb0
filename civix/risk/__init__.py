"""Frailty-risk stratification: cohort, point-in-time features, labels, models and monitoring."""
