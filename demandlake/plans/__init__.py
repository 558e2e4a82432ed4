"""Jobs: functions of ``(spark, source_dir)`` that read the raw tables and run one plan.

``source_dir`` holds one Parquet dataset per raw table (``vbak.parquet`` ...).
Run parameters come from :class:`demandlake.plans.params.RunParameters`.
"""
