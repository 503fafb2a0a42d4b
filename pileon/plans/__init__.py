"""Jobs that combine operators with checks and reports, and commit the results to a store atomically."""
