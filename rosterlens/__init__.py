"""rosterlens: workforce analytics on Spark.

Loads raw employee records (a main export, CSV roster exports and spreadsheet
workbooks), cleans them, and computes headcount, turnover, tenure, pay, hiring
and exit trends, termination reasons, department workload, score and
demographic distributions and a searchable employee directory.  Every
operator is a function from DataFrame to DataFrame; nothing is collected to
the driver.
"""

__version__ = "0.1.0"
