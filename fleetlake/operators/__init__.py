"""DataFrame -> DataFrame operators: snapshots, pings, sequences and marts."""
