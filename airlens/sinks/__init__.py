"""Writers: the reading table, versioned snapshots, keyed stores and CSV exports."""
