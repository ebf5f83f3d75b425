"""Models that impute missing values and rank records for review."""
