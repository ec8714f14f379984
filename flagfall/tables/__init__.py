"""Write Parquet tables in Spark's catalog so that a job interrupted at any point can be safely rerun."""
