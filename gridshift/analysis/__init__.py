"""Before/after comparisons and descriptive statistics for every region."""
