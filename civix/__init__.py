"""civix: person-level extracts, data-quality reports and frailty-risk scoring on Spark."""

__version__ = "0.1.0"
