"""Library tests. Tests that use full tables read them from the directory set in TEST_DATA_DIR."""
