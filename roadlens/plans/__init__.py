"""The jobs. Each module holds DataFrame functions (inputs in, result out),
``<name>_job(spark, folder)`` forms that read stored tables, and reference
SQL constants used by the tests."""
