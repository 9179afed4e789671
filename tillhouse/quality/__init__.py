"""Data quality audits of the exports: records repaired, overwritten or rejected on load, and later corrections."""
