"""Data quality: declarative model checks, the quality gate built on them, and raw table monitors."""
