"""Jobs and queries over the delivery tables, one function per job or query."""
