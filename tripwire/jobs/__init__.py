"""Ready-made jobs over the standard table layout.

Each job takes a SparkSession and the folder holding ``alert_log``,
``alert_messages`` and ``rule_log`` (Parquet), plus optional parameters, and
returns a DataFrame.  Jobs that land data also offer a writer.
"""
