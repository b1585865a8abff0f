"""Data audits and business reports built on the models."""
