"""Table-in, table-out operators: the building blocks of the named plans."""
