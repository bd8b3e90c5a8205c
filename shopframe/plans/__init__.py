"""End-to-end jobs.  Each public job takes ``(spark, data_dir)``, reads the
inputs it needs from ``data_dir`` and returns its result as a DataFrame;
jobs that persist a table or report write it under the session's output
root (see ``shopframe.session``) and return what they wrote."""
