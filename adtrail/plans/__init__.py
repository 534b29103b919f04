"""The reports: functions from input DataFrames to report DataFrames."""
