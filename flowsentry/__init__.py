"""Threat detection on network flows with Apache Spark.

Raw flow exports are cleaned, split and used to train tree classifiers. Requests are scored and
explained, and every decision is written to a pseudonymised audit log that feeds the reports.
"""

__version__ = "0.1.0"
