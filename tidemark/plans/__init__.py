"""Model plans: staging, enriched, fact and dimension, reports and whole jobs."""
