"""Named reports and jobs, each a function of ``(spark, data_dir)``.

* ``batch``   read-only reports over the input tables.
* ``jobs``    jobs that write stored tables and return what they stored.
* ``reference_sql`` independent SQL statements of what several reports
  return, used by the test suite to check them.
"""
