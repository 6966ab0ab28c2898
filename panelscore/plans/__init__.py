"""Jobs: each builds one result from the raw tables of a source folder."""
