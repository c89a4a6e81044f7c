"""End-to-end jobs of a study team, each reading the delivered tables from a folder."""
