"""DataFrame -> DataFrame operators over the raw table, the catalogue and the response log."""
