"""Column rules built only from Spark SQL expressions (no Python UDFs).

Every function returns a :class:`pyspark.sql.Column`, so the rules stay
inside whole-stage code generation wherever they are used.
"""
