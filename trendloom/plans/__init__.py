"""Named queries: functions that take (spark, data_dir) and pass the input tables to an analysis or a job."""
