"""Jobs: plans that write tables and report on what they wrote."""
