"""Jobs that maintain the stored tables. Each can be safely interrupted and rerun at any time."""
