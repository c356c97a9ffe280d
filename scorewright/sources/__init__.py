"""Reading and writing: typed bank tables, the raw delimited export, application records,
the versioned model store, the restartable ledger merge and the CSV export."""
