"""Column expressions shared by the jobs: time parsing, text and CSV splitting."""
