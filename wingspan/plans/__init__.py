"""Jobs: functions of (spark, source folder) that run the pipeline steps and return results."""
