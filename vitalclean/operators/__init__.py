"""DataFrame operators: ingestion, statistics, cleaning, history and audits."""
