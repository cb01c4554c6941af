"""Tests of the library. `TEST_DATA_DIR` points to the folder that holds the sample tables."""
