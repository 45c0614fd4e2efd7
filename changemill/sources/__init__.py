"""Data sources and storage: Kafka, file directories and versioned tables."""
