"""Data quality: declarative checks on the models, and audits of the raw tables."""
