"""A/B testing: per-user metrics, significance tests and experiment planning."""
