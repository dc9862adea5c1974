"""Column expressions shared by the jobs: whitespace trimming, exact money
arithmetic and calendar attributes. All are built-in Spark expressions."""
