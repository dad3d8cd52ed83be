"""Running on a cluster: the session, files, intermediate tables and an even spread of work."""
