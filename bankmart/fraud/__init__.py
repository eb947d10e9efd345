"""Fraud analysis: review lists, suspicious patterns, and transfer and shared-contact graphs."""
