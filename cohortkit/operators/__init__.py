"""The extract operators: functions from DataFrames to lazy DataFrames."""
