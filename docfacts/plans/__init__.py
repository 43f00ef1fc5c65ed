"""Plans: ingestion, reports, analyses over the stored tables, and the knowledge base."""
