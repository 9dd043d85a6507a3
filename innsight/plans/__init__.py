"""The named jobs. Each is a function of ``(spark, root)``: it reads the tables under
``root`` (see ``innsight.sources.tables``) and returns a DataFrame. Jobs that write
(staging, warehouse, reports, stream sinks) do so under a new folder in the shared
checkpoint folder and return what they wrote, read back."""
