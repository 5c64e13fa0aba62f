"""Reading and writing: staged tables, raw files, stored warehouse tables."""
