"""Jobs over a folder of input tables, and the end-to-end daily job."""
