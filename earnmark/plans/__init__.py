"""Model lineage and the jobs that load, refresh and maintain a store."""
