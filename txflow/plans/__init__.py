"""Named batch and stream jobs over a folder of tables. Each takes
``(spark, tables_dir)`` and returns the job's result as a DataFrame; jobs that
also write tables put them in a new run folder under the session's shared
checkpoint folder."""


def job(fn):
    """Mark a function as a runnable job (listed by ``python -m txflow``)."""
    fn.is_job = True
    return fn
