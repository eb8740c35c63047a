"""Column expressions for dates and scraped values, and the executor-side HTML reader."""
