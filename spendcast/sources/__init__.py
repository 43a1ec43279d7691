"""Table readers and writers: raw tables, snapshots, lineage, model store, prediction log."""
