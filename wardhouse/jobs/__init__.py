"""Built-in jobs that run on a warehouse or an extract, each a function of ``(spark, data_dir)``.

A job applies the library to the tables in ``data_dir`` and returns a DataFrame. Dates default to
the period in ``wardhouse.jobs.defaults``. Jobs that write tables take a ``root`` directory and
resume when rerun with the same one. Without it, they use a new directory in shared scratch space.
"""
