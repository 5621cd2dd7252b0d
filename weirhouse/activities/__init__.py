"""Sport activity ingestion from a paginated API and a message topic."""
