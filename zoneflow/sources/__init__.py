"""Sources: data set tables, landing CSV lines, topics and database tables."""
