"""Jobs and ready-made queries that wire operators to stored tables."""
