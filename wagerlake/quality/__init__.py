"""Data quality: load validation, quarantine, and schema and settlement audits."""
