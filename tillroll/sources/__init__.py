"""I/O for landing files, batch partitions, the catalog table, change logs and report folders."""
