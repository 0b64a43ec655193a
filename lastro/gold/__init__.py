"""The Gold layer: views over Silver, incrementally maintained summary tables, and reporting exports."""
