"""Individual stages of the year-end job, for tracing an exported figure back to its source rows."""
