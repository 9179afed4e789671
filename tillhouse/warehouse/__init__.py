"""ETL from raw export records into the star schema and its two views."""
