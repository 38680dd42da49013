"""End-to-end jobs: exports, ingestion and the flagship triangle counts."""
