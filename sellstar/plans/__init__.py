"""End-to-end jobs over a landing folder of raw tables, one function per
query taking ``(spark, base_dir)``; the model graph; the declared check
suite; and the reference SQL the tests compare the jobs with."""
