"""Built-in jobs that run on a directory of source tables.

Each job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write output also take an `out_dir`, which
defaults to a new directory under `spark.checkpoint.dir`. Numbers in the job descriptions are defaults that a
`rules.yaml` next to the tables can override. `sql/` contains plain SQL equivalents of most jobs.
"""
