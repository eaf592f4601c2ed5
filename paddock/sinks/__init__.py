"""Writers: full refresh, partition replace, keyed upsert, catalog tables."""
