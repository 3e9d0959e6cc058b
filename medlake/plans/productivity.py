"""What was delivered: consultations against credited hours, and the monthly report over all facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP = ["periodo", "cod_oricentro", "cod_centro", "cod_especialidad"]


def consultation_yield(hours: DataFrame, consultations: DataFrame) -> DataFrame:
    """Delivered consultations per credited hour by month, facility and standard specialty.

    A side that has no rows for a combination counts 0; without hours there is no yield.
    Both facts are stacked and summed once, which needs no join.
    """
    amount = "decimal(20,2)"
    both = hours.select(*GROUP, F.col("horas_efec_def").cast(amount).alias("h"), F.lit(0).alias("n")).unionByName(
        consultations.select(*GROUP, F.lit(0).cast(amount).alias("h"), F.lit(1).alias("n")))
    total = both.groupBy(*GROUP).agg(F.coalesce(F.sum("h"), F.lit(0)).cast(amount).alias("horas"),
                                     F.sum("n").alias("consultas"))
    return total.withColumn("rendimiento", F.when(F.col("horas") != 0, F.col("consultas") / F.col("horas").cast("double")))


def activity_report(consultations: DataFrame, waits: DataFrame, hours: DataFrame, emergencies: DataFrame) -> DataFrame:
    """Consultations, mean wait, credited hours and emergencies by month at three levels.

    ``nivel`` is ``centro`` (facility), ``red`` (care origin) or ``total``.  The facts are
    summed per facility, stacked and summed again, so none is joined to another and the
    mean wait of every level weighs each appointment alike.
    """
    place, amount = ["periodo", "cod_oricentro", "cod_centro"], "decimal(20,2)"
    sums = {"consultas": F.count("*"), "espera": F.sum("diferimiento"), "citas": F.count("diferimiento"),
            "horas": F.sum(F.col("horas_efec_def").cast(amount)), "emergencias": F.count("*")}

    def fact(rows: DataFrame, *names: str) -> DataFrame:
        return rows.groupBy(*place).agg(*[sums[name].alias(name) for name in names])

    facts = fact(consultations, "consultas")
    for part in (fact(waits, "espera", "citas"), fact(hours, "horas"), fact(emergencies, "emergencias")):
        facts = facts.unionByName(part, allowMissingColumns=True)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    columns = [F.col(c) for c in place]
    summed = facts.groupingSets([columns, columns[:2], columns[:1]], *columns).agg(
        F.grouping_id().alias("level"), total("consultas").alias("consultas"), (F.sum("espera") / F.sum("citas")).alias("espera_media"),
        total("horas").cast(amount).alias("horas"), total("emergencias").alias("emergencias"))
    nivel = F.when(F.col("level") == 0, "centro").when(F.col("level") == 1, "red").otherwise("total")
    return summed.select("periodo", nivel.alias("nivel"), *place[1:], "consultas", "espera_media", "horas", "emergencias")
