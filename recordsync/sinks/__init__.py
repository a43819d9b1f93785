"""Writers: append, overwrite, keyed upsert, managed table, JSON export."""
