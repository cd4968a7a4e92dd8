"""Silver layer: cleans bronze snapshots and raw clickstream records into typed tables deduplicated by key."""
