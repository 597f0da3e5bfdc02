"""Column expressions shared by all jobs: money arithmetic, number parsing, JSON and UTC time."""
